-- Piece: the value `text` in title case.
array_to_string([
    upper(word[1]) || word[2:]
    FOR word IN regexp_extract_all(lower(text), '[^ ;:!?,._/&(-]*[ ;:!?,._/&(-]?')
], '')
