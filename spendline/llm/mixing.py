"""Mixing a corpus to token targets by entropy balancing (Hainmueller, 2012). Built-in functions only.

Of all sampling rates that meet the targets, these are the closest to the base rates in relative entropy per token:

    rate = min(max_copies, base * exp(sum of the duals of the groups that the document is in))

The duals minimise a convex function whose gradient is each group's tokens taken less its target. Gradient, curvature
and duals all stay in DataFrames, so there may be as many groups as there are web sites.
"""

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.llm.rows import unpack_row, pack_row
from spendline.llm.workspace import CheckpointFn, keep, working_tables
from spendline.operators.frames import prepare_skew_join
from spendline.operators.ordering import with_row_numbers, with_prefix_sums

_TOLERANCE = 1e-6
_MIN_FACTOR = 1e-30
_RANDOM_BITS = 52
_PRIORITY_SCALE = 1 << 48


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def with_cyclic_weights(
    groups: DataFrame, column: str, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` to one row per group: the given weights in turn, by code point of ``column`` with null last."""
    numbered = with_row_numbers(groups, [], [F.asc_nulls_last(column)], "weight")
    turn = ((F.col("weight") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", F.get(F.lit(list(weights)), turn))


def with_targets(groups: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` to groups that have a ``size`` and a ``weight``: ``share`` of all sizes, divided by weight.

    No group gets more than ``max_copies`` times its size. The excess goes to the others, again by weight.
    """
    ceiling = F.col("size") * max_copies
    weight = F.col("weight")
    per_weight = 0.0
    while True:
        full = ceiling <= weight * per_weight
        remaining = F.sum("size") * share - F.sum(F.when(full, ceiling).otherwise(0))
        raised = groups.agg(
            F.try_divide(remaining, F.sum(F.when(~full, weight)))
        ).first()[0]
        if raised is None or raised <= per_weight:
            return groups.withColumn(
                "target", F.least(ceiling.cast("double"), weight * per_weight)
            )
        per_weight = raised


def _tilted_rate() -> Column:
    return F.col("base") * F.exp("dual")


def _newton_steps(
    cells: DataFrame, margin: str, targets: DataFrame, max_copies: int
) -> DataFrame:
    """The ``step`` for the dual of each group of one margin that is off its target and can come closer.

    A margin's groups are disjoint, so its block of the Hessian is diagonal. Newton's step ``s`` is damped to
    ``log(1 + s)``, and is at least the step that would be exact without the cap. Tokens taken are concave in
    ``exp(dual)``, so neither overshoots.
    """
    rate = _tilted_rate()
    size = F.col("size")
    target = F.col("target")
    sums = cells.groupBy(margin).agg(
        F.sum(size * F.least(rate, F.lit(max_copies))).alias("taken"),
        F.sum(F.when(rate < max_copies, size * rate).otherwise(0)).alias("curvature"),
        F.sum(size * rate).alias("uncapped"),
    )
    gradient = F.col("taken") - target
    off_target = F.abs(gradient) > _TOLERANCE * F.greatest(target, F.lit(1))
    newton = F.try_divide(-gradient, "curvature")
    step = F.log(
        F.greatest(1 + newton, F.try_divide(target, "uncapped"), F.lit(_MIN_FACTOR))
    )
    movable = sums.join(targets, margin).filter(
        off_target & ((gradient > 0) | (F.col("curvature") > 0))
    )
    return movable.select(margin, step.alias("step"))


def _solve_duals(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    max_copies: int,
    max_sweeps: int,
    save: CheckpointFn,
) -> DataFrame:
    """Add each cell's summed ``dual``, taking a Newton step for one margin after the other until none moves."""
    cells = save(cells.withColumn("dual", F.lit(0.0)))
    for _ in range(max_sweeps):
        before = cells
        for margin, wanted in targets.items():
            steps = _newton_steps(cells, margin, wanted, max_copies)
            if not steps.isEmpty():
                stepped = cells.join(prepare_skew_join(steps), margin, "left")
                cells = save(
                    stepped.withColumn("dual", F.expr("dual + coalesce(step, 0)")).drop(
                        "step"
                    )
                )
        if cells is before:
            return cells
    raise ValueError(
        f"the targets were not met in {max_sweeps} sweeps; they probably contradict each other"
    )


def _with_copies(
    rated: DataFrame, strata: Sequence[str], row_count: int, seed: int
) -> DataFrame:
    """Round each ``rate`` down or up so that every stratum's tokens are off by at most half a document.

    Documents draw lots that favour a large fraction (Pareto sampling), and are rounded up in that order until the
    tokens that rounding down lost are made good. The running sum works in blocks of about ``sqrt(row_count)`` rows.
    """
    whole = F.floor("rate")
    fraction = F.col("rate") - whole
    draw = (
        F.shiftrightunsigned(F.xxhash64("id", "size", F.lit(seed)), 64 - _RANDOM_BITS)
        + 0.5
    ) / 2**_RANDOM_BITS
    lot = F.log(draw / (1 - draw)) - F.coalesce(
        F.log(fraction / (1 - fraction)), F.lit(0)
    )
    drawn = rated.withColumns(
        {
            "lot": F.floor(lot * _PRIORITY_SCALE),
            "offered": F.when(fraction > 0, F.col("size")).otherwise(0),
            "owed": (F.col("size") * fraction).cast("decimal(24,6)"),
        }
    )
    queued = with_prefix_sums(
        drawn,
        strata,
        "lot",
        ["offered", "owed"],
        _PRIORITY_SCALE // (isqrt(row_count) // 8 + 1),
    )
    rounded_up = F.expr("offered > 0 AND 2 * offered_before + offered <= 2 * owed_all")
    return queued.withColumn("copies", (whole + rounded_up.cast("int")).cast("int"))


def balance_mix(
    documents: DataFrame,
    targets: Mapping[str, DataFrame],
    max_copies: int,
    size_column: str = "size",
    id_column: str = "doc_id",
    base_rate: Column | None = None,
    seed: int = 0,
    max_sweeps: int = 100,
) -> DataFrame:
    """Add each document's tilted ``rate`` and the whole number of ``copies`` that the mix takes of it.

    ``targets`` maps a column of the documents, such as the source or the language, to a table of its values and
    their ``target`` tokens. All of them are met at once; a value without a target is unconstrained, and one that
    asks for more than ``max_copies`` of everything gets that. ``base_rate``, such as a quality score, favours some
    documents within their groups. The documents are read three times, so store a size that is costly to compute.

    Null is a group like any other. A document whose size or base rate is null or not positive gets no copy.
    Repeated rows are separate documents, and the result depends only on the rows and the seed. Other columns pass
    through, except that the results replace columns of their names.
    """
    margins = {f"margin_{number}": column for number, column in enumerate(targets)}

    def group(margin: str) -> Column:
        return F.struct(F.col(margins[margin]).alias("value")).alias(margin)

    base = (
        F.lit(1.0)
        if base_rate is None
        else F.nanvl(base_rate.cast("double"), F.lit(0.0))
    )
    rows = documents.select(
        pack_row(),
        F.col(id_column).alias("id"),
        F.greatest(F.col(size_column).cast("long"), F.lit(0)).alias("size"),
        F.greatest(base, F.lit(0.0)).alias("base"),
        *map(group, margins),
    )
    wanted = {
        margin: targets[column].select(group(margin), "target").dropna()
        for margin, column in margins.items()
    }
    cell = [*margins, "base"]
    with working_tables(documents.sparkSession, "duals") as save:
        cells = rows.groupBy(cell).agg(
            F.sum("size").alias("size"), F.count("*").alias("documents")
        )
        solved = _solve_duals(cells, wanted, max_copies, max_sweeps, save)
        row_count = solved.agg(F.sum("documents")).first()[0] or 0
        capped = F.round(F.least(_tilted_rate(), F.lit(max_copies)), 12)
        rates = keep(solved.select(*cell, capped.alias("rate")), "rates")
    rated = rows.join(rates, cell).withColumn("rate", F.expr("if(size > 0, rate, 0)"))
    rounded = _with_copies(rated, list(margins), row_count, seed)
    return unpack_row(rounded, {"rate": F.col("rate"), "copies": F.col("copies")})


def explode_copies(balanced: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` says, numbered from 0 in ``copy``."""
    return balanced.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
