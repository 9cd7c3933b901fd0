"""Hour and day bucketing and local time formatting for timestamps in epoch seconds."""

from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendline.functions.numbers import as_column, quotient

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
YEAR_2100_S = 4_102_444_800

# Range of timestamps whose local date has a four-digit year in every time zone: 0001-01-02 to 9999-12-30.
_MIN_FORMATTABLE_S = -62_135_510_400
_MAX_FORMATTABLE_S = 253_402_214_399

# IANA names missing from Java's time zone list, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def floor_to(epoch_s: Column | str, interval_s: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_s``, even before 1970; return null on 64-bit overflow."""
    return F.try_subtract(epoch_s, F.pmod(epoch_s, F.lit(interval_s)))


def hour_start(epoch_s: Column | str) -> Column:
    return floor_to(epoch_s, HOUR)


def ceil_to_hour(epoch_s: Column | str) -> Column:
    """Round a timestamp up to the next hour, unless it is already on an hour boundary."""
    return -hour_start(-as_column(epoch_s))


def utc_day(epoch_s: Column | str) -> Column:
    return F.date_from_unix_date(quotient(floor_to(epoch_s, DAY), DAY).cast("int"))


def day_bin(epoch_s: Column | str) -> Column:
    """Return the UTC date, clamping timestamps before 1970 to one bin and those from 2100 onward to another.

    Without clamping, a producer sending epoch milliseconds would create a new partition every 86 seconds.
    Binning preserves order, so a time range still maps to a contiguous range of bins.
    """
    return utc_day(F.least(F.greatest(epoch_s, F.lit(-1)), F.lit(YEAR_2100_S)))


def day_bin_of(epoch_s: int) -> date:
    """Compute ``day_bin`` for a Python integer."""
    return date(1970, 1, 1) + timedelta(days=min(max(epoch_s, -1), YEAR_2100_S) // DAY)


def _wall_clock_s(epoch_s: Column | str, zone: Column) -> Column:
    epoch_s = as_column(epoch_s)
    local_s = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_s), zone))
    return F.when(epoch_s.between(_MIN_FORMATTABLE_S, _MAX_FORMATTABLE_S), local_s)


def local_day(epoch_s: Column | str, zone: Column) -> Column:
    return utc_day(_wall_clock_s(epoch_s, zone))


def local_datetime_text(epoch_s: Column | str, zone: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss`` in ``zone``.

    Casts a ``TIMESTAMP_NTZ`` to string because ``date_format`` would depend on the session time zone.
    """
    since_epoch = F.expr("INTERVAL '1' SECOND") * _wall_clock_s(epoch_s, zone)
    local_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.replace(local_timestamp.cast("string"), F.lit(" "), F.lit("T"))


def local_clock_text(epoch_s: Column | str, zone: Column) -> Column:
    """Format a timestamp as ``hh:mm`` in ``zone``."""
    return F.substring(local_datetime_text(epoch_s, zone), 12, 5)


def zone_or_utc(spark: SparkSession, zone_col: str) -> Column:
    """Return the time zone in ``zone_col`` if it exactly matches an IANA name, falling back to UTC.

    Spark itself also accepts offsets and abbreviations, and fails the job on an unknown name.
    """
    jvm = spark._jvm
    zone_ids = jvm.java.lang.String.join(
        " ", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone_ids_sql = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    aliases_sql = " ".join(
        f"WHEN `{zone_col}` = '{name}' THEN '{zone}'"
        for name, zone in _ZONE_ALIASES.items()
    )
    return F.expr(
        f"CASE WHEN `{zone_col}` IN ({zone_ids_sql}) THEN `{zone_col}` {aliases_sql} ELSE 'UTC' END"
    )
