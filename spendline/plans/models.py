"""Plans for fitting and validating user spend models."""

from pyspark.sql import DataFrame, SparkSession

from spendline.models import forecast, gaps, segments
from spendline.plans.common import read_ledger, read_scales
from spendline.plans.common_sql import LEDGER_CTE, SCALES_CTE


def fit_gap_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's mean gap between transactions and compare it with their configured scale."""
    return gaps.fit_scales(read_ledger(spark, data_dir), read_scales(spark, data_dir))


FIT_GAP_SCALES_SQL = f"""
WITH {LEDGER_CTE}, {SCALES_CTE}
SELECT user_id, count(*) - 1 AS gaps, (max(epoch_s) - min(epoch_s)) / nullif(gaps, 0) AS mean_gap_s, scale,
       mean_gap_s / scale AS ratio
FROM ledger LEFT JOIN scales USING (user_id) GROUP BY user_id, scale"""


def check_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance (0 to 1) of each user's gaps from their configured exponential model."""
    return gaps.compute_ks_distances(
        read_ledger(spark, data_dir), read_scales(spark, data_dir)
    )


CHECK_GAP_MODEL_SQL = f"""
WITH {LEDGER_CTE}, {SCALES_CTE},
steps AS (SELECT user_id, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS gap_s FROM ledger),
ranked AS (
    SELECT user_id, scale, 1 - exp(-gap_s / scale) AS expected, count(*) OVER (PARTITION BY user_id) AS gaps,
           row_number() OVER (PARTITION BY user_id ORDER BY gap_s) AS nth
    FROM steps JOIN scales USING (user_id) WHERE gap_s IS NOT NULL)
SELECT user_id, scale, gaps, max(greatest(nth / gaps - expected, expected - (nth - 1) / gaps)) AS distance
FROM ranked GROUP BY ALL"""


def fit_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component exponential mixture to all gaps to separate bursts, regular spending and long pauses."""
    return gaps.fit_mixture(read_ledger(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the time of day at which they spend."""
    return segments.segment_users(read_ledger(spark, data_dir))


def forecast_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest day-ahead forecasts of each user's spend on the ledger's last seven days, training on earlier data."""
    return forecast.backtest(read_ledger(spark, data_dir))
