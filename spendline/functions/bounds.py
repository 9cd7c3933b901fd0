"""Parsing of user-supplied time range bounds: epoch seconds, relative durations and ISO 8601 timestamps."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendline.functions.numbers import quotient
from spendline.functions.times import DAY, HOUR, WEEK

# Seconds per duration unit, in the order the units must appear.
_UNIT_SECONDS = {"w": WEEK, "d": DAY, "h": HOUR, "m": 60, "s": 1}
# Long-form aliases for each unit. A plural "s" is also accepted.
_UNIT_ALIASES = {
    "w": "wk|week",
    "d": "dy|day",
    "h": "hr|hour",
    "m": "min|minute",
    "s": "sec|second",
}

_EPOCH_PATTERN = r"\A-?[0-9]{1,18}\z"
_DURATION_UNIT_PATTERNS = (
    rf"(?:[0-9]{{1,9}}+(?:\.[0-9]++)? *+(?:{unit}|(?:{aliases})s?) *+(?:[,/] *+(?=[0-9]))?)?"
    for unit, aliases in _UNIT_ALIASES.items()
)
_DURATION_PATTERN = rf"(?i)\A[+-]? *+(?=[0-9]){''.join(_DURATION_UNIT_PATTERNS)}\z"
_CLOCK_PATTERN = (
    r"\A[+-]? *+(?:[0-9]{0,2}|[0-9]{1,9}(?::[0-9]{2}){1,2}):[0-9]{2}(?:\.[0-9]++)?\z"
)
_HH, _MM = "(?:[01][0-9]|2[0-3])", "[0-5][0-9]"
_ISO_EXTENDED_PATTERN = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:T{_HH}:{_MM}:{_MM}(?:\.[0-9]++)?(?:Z|[+-]{_HH}:{_MM})?)?"
_ISO_COMPACT_PATTERN = rf"[0-9]{{8}}T{_HH}{_MM}{_MM}Z"
_ISO_PATTERN = rf"\A(?!0000)(?:{_ISO_EXTENDED_PATTERN}|{_ISO_COMPACT_PATTERN})\z"
_COMPACT_FIELDS_PATTERN = r"\A([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})"
_DIGITS_PER_STEP = 9


def resolve_bound(text: Column, now_s: Column) -> Column:
    """Convert an already trimmed bound to epoch seconds, or null if it matches none of these formats.

    - ``1729421283``: epoch seconds, up to 18 digits.
    - ``-2h30m``, ``-1.5 days``, ``1 hr, 5 mins``, or clock notation from ``:30`` to ``-2:04:13:02``: a duration added
      to ``now_s``, truncated toward zero to whole seconds.
    - ``2024-10-20``, ``2024-10-20T03:48:03-07:00``, ``20241020T104803Z``: UTC unless an offset is given.
    """
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    return (
        F.when(
            text.rlike(_DURATION_PATTERN),
            F.try_add(now_s, sign * _parse_duration_s(text)),
        )
        .when(text.rlike(_EPOCH_PATTERN), text.cast("bigint"))
        .when(text.rlike(_ISO_PATTERN), _parse_iso_s(text))
        .when(text.rlike(_CLOCK_PATTERN), F.try_add(now_s, sign * _parse_clock_s(text)))
    )


def _parse_digits(text: Column) -> Column:
    """Parse a digit string as a bigint, treating an empty string as 0."""
    return F.concat(F.lit("0"), text).cast("bigint")


def _to_seconds(unit_values: list[Column]) -> Column:
    return reduce(operator.add, map(operator.mul, unit_values, _UNIT_SECONDS.values()))


def _parse_duration_s(text: Column) -> Column:
    int_parts = [
        _parse_digits(
            F.regexp_extract(text, rf"(?i)(?<![.0-9])([0-9]++)[.0-9]*+ *+{unit}", 1)
        )
        for unit in _UNIT_SECONDS
    ]
    return _to_seconds(int_parts) + F.when(
        text.contains("."), _sum_fractions_s(text)
    ).otherwise(0)


def _parse_clock_s(text: Column) -> Column:
    fields = F.split(F.regexp_extract(text, "[0-9:]++", 0), ":")
    return _to_seconds(
        [
            F.coalesce(_parse_digits(F.try_element_at(fields, F.lit(i))), F.lit(0))
            for i in range(-5, 0)
        ]
    )


def _sum_fractions_s(text: Column) -> Column:
    """Sum the fractional parts into whole seconds, using long multiplication to stay exact at any precision."""
    fractions = [
        F.regexp_extract(text, rf"(?i)\.([0-9]++) *+{unit}", 1)
        for unit in _UNIT_SECONDS
    ]

    def propagate_carry(carry: Column, chunk_index: Column) -> Column:
        start = chunk_index * _DIGITS_PER_STEP + 1
        chunks = [
            F.rpad(F.substring(digits, start, _DIGITS_PER_STEP), _DIGITS_PER_STEP, "0")
            for digits in fractions
        ]
        return quotient(
            carry + _to_seconds([chunk.cast("bigint") for chunk in chunks]),
            10**_DIGITS_PER_STEP,
        )

    chunk_indices = F.sequence(
        quotient(F.length(text), _DIGITS_PER_STEP).cast("int"), F.lit(0)
    )
    return F.aggregate(chunk_indices, F.lit(0).cast("bigint"), propagate_carry)


def _parse_iso_s(text: Column) -> Column:
    extended_iso = F.regexp_replace(text, _COMPACT_FIELDS_PATTERN, "$1-$2-$3T$4:$5:")
    epoch_days = F.unix_date(F.substring(extended_iso, 1, 10).try_cast("date")).cast(
        "bigint"
    )
    hours, minutes, seconds = (
        _parse_digits(F.substring(extended_iso, start, 2)) for start in (12, 15, 18)
    )
    offset = (
        _parse_digits(F.substring(text, -5, 2)) * HOUR
        + _parse_digits(F.substring(text, -2, 2)) * 60
    )
    utc_offset_s = (
        F.when(text.rlike(r"\+..:..\z"), offset)
        .when(text.rlike(r"-..:..\z"), -offset)
        .otherwise(0)
    )
    return epoch_days * DAY + hours * HOUR + minutes * 60 + seconds - utc_offset_s
