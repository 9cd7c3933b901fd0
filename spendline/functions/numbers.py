"""Money types, exact integer arithmetic and strict parsing of numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_SCIENTIFIC_AMOUNT_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?[eE]([+-]?[0-9]++)\z"
_SCIENTIFIC_ZERO_PATTERN = r"\A-?[0.]++[eE]"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quotient(value: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor))


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, zero_money())


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, using a fixed decimal type that does not widen on re-aggregation."""
    return F.sum(amount).cast(MONEY_SUM)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; return null if malformed or on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents; return null if malformed or on overflow.

    The amount is never converted to a float. Exponents that shift every digit out of range are handled
    explicitly, because the decimal cast would expand ``1e-999999999`` digit by digit and fail the task.
    """
    amount = text.try_cast(MONEY)
    exponent = F.regexp_extract(text, _SCIENTIFIC_AMOUNT_PATTERN, 1).cast("double")
    max_exponent = F.length(text) + 18
    scaled_amount = F.when(
        text.rlike(_SCIENTIFIC_ZERO_PATTERN) | (exponent < -max_exponent), zero_money()
    ).when(exponent <= max_exponent, amount)
    return F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_AMOUNT_PATTERN), scaled_amount
    )
