"""Expressions for parsing ';'-delimited lines.

Spark's CSV reader applies one header to all files and cannot distinguish an empty field from a missing
one, so exports are read as text and split here.
"""

from airstrata.functions.sql import text

# Possessive quantifiers keep very long fields from growing the backtracking stack.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_DELIMITED_FIELD_PATTERN = text(rf';((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^;]*+)')
_QUOTED_FIELD_PATTERN = text(rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)')


def split_fields(line: str) -> str:
    """Split a line into an array of fields. An empty line yields an empty array.

    If a field starts with a double quote, delimiters are literal until the closing quote or the end of
    the line. Doubled quotes in that section are unescaped, and any other quote is literal.
    """
    unquoted = f"""concat(
        replace(regexp_extract(cell, {_QUOTED_FIELD_PATTERN}, 1), '""', '"'),
        regexp_extract(cell, {_QUOTED_FIELD_PATTERN}, 2))"""
    return f"""CASE
        WHEN {line} = '' THEN array()
        WHEN NOT contains({line}, '"') THEN split({line}, ';', -1)
        ELSE transform(
            regexp_extract_all(concat(';', {line}), {_DELIMITED_FIELD_PATTERN}, 1),
            cell -> if(startswith(cell, '"'), {unquoted}, cell))
        END"""


def reverse_header_names(header: str, fields: str) -> str:
    """Return the header names that have a field in this row, in reverse order."""
    return f"reverse(slice({header}, 1, size({fields})))"


def get_field_by_name(fields: str, reversed_header: str, name: str) -> str:
    """Return the row's last field called ``name``, or null. ``reversed_header`` comes from ``reverse_header_names``."""
    position_from_end = f"nullif(int(array_position({reversed_header}, {name})), 0)"
    return f"get({fields}, size({reversed_header}) - {position_from_end})"
