"""Text transducers that deobfuscate identifiers while tracking offsets into the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html import unescape
from urllib.parse import unquote

# A transducer yields its edits from left to right, as (start, end, replacement).
Edit = tuple[int, int, str]

# Maps Cyrillic and Greek letters, and some punctuation, to their ASCII look-alikes.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅ", "aeopcyxijsdhqwABEKMHOPCTYXIJS")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Words that repeat the following digit.
REPEATS = {"double": 2, "triple": 3}
# Bracketed substitutes for "@" and ".", in English, French, Spanish and German.
AT_NAMES = ("@", "at", "arobase", "arroba", "ät")
DOT_NAMES = (".", "dot", "period", "point", "punto", "punkt")
# A bare "at" is treated as "@" only before an obfuscated domain ending in one of these TLDs.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov mil info biz io co uk de fr es nl ru cn jp ca au eu".split()
)

# Accented Latin letters are not matched, so nearly all European prose is left unchanged.
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7F\xC0-ɏ]")
_HTML_ENTITY = re.compile(
    r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|hyphen|nbsp|shy);"
)
_PERCENT_ESCAPE = re.compile(r"%(?:40|2[0bde])")
_SPACED_OUT = re.compile(r"(?<!\w)[a-z0-9](?: [a-z0-9._+@-](?!\w)){6,}")

_DIGIT_NAME = f"(?:{'|'.join(DIGIT_NAMES)}|oh)"
_REPEAT = "|".join(REPEATS)
_DIGIT = rf"(?:[0-9]|(?<![^\W\d])(?:(?:{_REPEAT})[ -])?{_DIGIT_NAME}(?![^\W\d]))"
_DIGIT_NAME_PATTERNS = [
    re.compile(rf"{name}(?![a-z])(?<![a-z]{name})") for name in DIGIT_NAMES
]
_NUMBER = re.compile(
    rf"(?:\bplus )?{_DIGIT}(?:(?: point |[ ,.()-]{{0,3}}){_DIGIT}){{3,}}"
)
_NUMBER_PART = re.compile(
    rf"(?:({_REPEAT})[ -])?({_DIGIT_NAME}|plus | point |(?<=[a-z])[ ,-]+|[ ,-]+(?=[a-z]))"
)
_NUMBER_REPLACEMENTS = {
    "plus ": "+",
    " point ": ".",
    "oh": "0",
    **dict(zip(DIGIT_NAMES, "0123456789")),
}

_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_BRACKETED_AT, _BRACKETED_DOT = (
    f" ?{_OPEN}(?:{'|'.join(map(re.escape, names))}){_CLOSE} ?"
    for names in (AT_NAMES, DOT_NAMES)
)
_DOT = f"(?:{_BRACKETED_DOT}| dot |_dot_)"
_DOMAIN = rf"(?:[a-z0-9-]{{1,63}}(?:\.|{_DOT})){{0,6}}[a-z0-9-]{{1,63}}{_DOT}"
_AT = rf"{_BRACKETED_AT}| @ |(?: at |_at_)(?={_DOMAIN}(?:{'|'.join(TOP_LEVEL_DOMAINS)})\b)"
_EMAIL_SEPARATOR = re.compile(rf"(?<=[a-z0-9])(?:({_AT})|{_DOT})(?=[a-z0-9])")
_EMAIL_SEPARATOR_HINTS = ("[", "(", "{", "<", " dot ", "_dot_", " @ ")


class EditedText:
    """Text with edits applied, and a mapping from its offsets back to the source text."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        chunks, source_offset, output_offset = [], 0, 0
        self._starts, self._edits = [-1], [(0, 0, 0)]
        for start, end, replacement in edits:
            chunks += (source[source_offset:start], replacement)
            self._starts.append(output_offset + start - source_offset)
            source_offset = end
            output_offset = self._starts[-1] + len(replacement)
            self._edits.append((output_offset, start, end))
        self.text = "".join((*chunks, source[source_offset:]))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the edited text back to the source text. The span must not be empty."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        output_end, start, end = self._edits[bisect_right(self._starts, offset) - 1]
        source_offset = end + offset - output_end
        return (
            (start, end) if offset < output_end else (source_offset, source_offset + 1)
        )


class DeobfuscatedText:
    """Text with ASCII letters lower-cased and each transducer applied in order."""

    def __init__(self, source: str):
        self.text = source.encode().lower().decode()
        self.steps: list[EditedText] = []
        for transducer in (
            escapes,
            homoglyphs,
            spaced_letters,
            at_and_dot,
            spelled_digits,
        ):
            if edits := list(transducer(self.text)):
                self.steps.append(EditedText(self.text, edits))
                self.text = self.steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for step in reversed(self.steps):
            start, end = step.source_span(start, end)
        return start, end


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references such as "&#64;" and percent-encoded symbols such as "%40"."""
    matches = [*_HTML_ENTITY.finditer(text), *_PERCENT_ESCAPE.finditer(text)]
    for match in sorted(matches, key=re.Match.start):
        yield *match.span(), unescape(unquote(match[0])).encode().lower().decode()


def homoglyphs(text: str) -> Iterator[Edit]:
    """Convert homoglyphs, styled letters and Unicode digits to ASCII, and drop invisible characters."""
    for match in _NON_LATIN_CHAR.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = HOMOGLYPHS.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield *match.span(), replacement.lower()


def spaced_letters(text: str) -> Iterator[Edit]:
    """Remove the spaces from email addresses written with a space after every character."""
    if " @ " in text:
        for match in _SPACED_OUT.finditer(text):
            if "@" in match[0]:
                yield from (
                    (offset, offset + 1, "")
                    for offset in range(match.start() + 1, match.end(), 2)
                )


def at_and_dot(text: str) -> Iterator[Edit]:
    """Restore "@" and "." from "[at]", "(dot)", " dot " and similar forms between letters or digits."""
    if any(hint in text for hint in _EMAIL_SEPARATOR_HINTS):
        for match in _EMAIL_SEPARATOR.finditer(text):
            yield *match.span(), "@" if match[1] else "."


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to contiguous numerals within runs of four or more digits."""
    if any(pattern.search(text) for pattern in _DIGIT_NAME_PATTERNS):
        for number in _NUMBER.finditer(text):
            for part in _NUMBER_PART.finditer(text, *number.span()):
                yield *part.span(), _NUMBER_REPLACEMENTS.get(part[2], "") * REPEATS.get(
                    part[1], 1
                )
