"""Strict CSV line parsing for files whose columns are known only from their header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, or return null if it is malformed.

    A field may be enclosed in double quotes, with inner quotes escaped by doubling. Any other quote is an error,
    whereas ``from_csv`` would parse it leniently. Backslashes are literal and whitespace is not trimmed.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
