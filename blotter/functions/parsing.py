"""Parsers for the number and date formats used in the source data.

Spark's casts are more lenient than the source formats (signs, tabs, exponents), so text is
validated with a regex first. Malformed text never raises, regardless of ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, ltrim, substring, when


@dataclass(frozen=True)
class TextFormat:
    """A text format defined by a regex and a target type. Surrounding spaces are allowed."""

    pattern: str
    data_type: str

    def accepts(self, text: Column, or_blank: bool = False) -> Column:
        """Check whether the text matches the format. The result is never null."""
        matches = text.rlike(rf"\A *+(?:{self.pattern}){'?' if or_blank else ''} *+\z")
        return coalesce(matches, lit(or_blank))

    def convert(self, text: Column) -> Column:
        """Cast well-formed or null text to the target type.

        Validate the text first: Spark throws and catches an exception for each malformed value.
        """
        return text.try_cast(self.data_type)

    def parse(self, text: Column) -> Column:
        """Validate and cast the text, returning null if it is malformed."""
        return when(self.accepts(text), self.convert(text))


class MonthFirstDateFormat(TextFormat):
    """A date format that starts with ``MM/dd/yyyy``."""

    def convert(self, text: Column) -> Column:
        # Casting the reordered text is faster than Spark's date formatter.
        text = ltrim(text)
        year, month, day = (
            substring(text, *pos_and_len) for pos_and_len in ((7, 4), (1, 2), (4, 2))
        )
        return concat_ws("-", year, month, day).try_cast(self.data_type)


# Month/day combinations that are valid in every year, i.e. all except 29 February.
_MONTH_DAY_PATTERN = (
    "(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])/(?:29|30)"
    "|(?:0[13578]|1[02])/31"
)
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = (
    f"[0-9]{{2}}{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00"
)
_VALID_DATE_PATTERN = (
    f"(?:{_MONTH_DAY_PATTERN})/(?!0000)[0-9]{{4}}|02/29/(?:{_LEAP_YEAR_PATTERN})"
)
_TIME_PATTERN = "(?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M"

# Example: 03/07/2021 12:00:00 AM. The time of day is validated and then discarded.
REPORT_TIMESTAMP = MonthFirstDateFormat(
    f"(?:{_VALID_DATE_PATTERN}) {_TIME_PATTERN}", "date"
)
REPORT_NUMBER = TextFormat("[0-9]{1,18}", "bigint")
CODE = TextFormat("[0-9]{1,4}", "smallint")
# Up to three digits, from -255 to 255.
AGE = TextFormat("-?(?:[0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])", "smallint")
COORDINATE = TextFormat(r"-?[0-9]{1,3}(?:\.[0-9]+)?", "float")
MEASUREMENT = TextFormat(r"[0-9]+(?:\.[0-9]+)?", "float")
