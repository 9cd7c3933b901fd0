"""Removing lines that repeat an earlier line, exactly or within a few character edits. Built-in functions only.

This is a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007): two lines within ``k`` edits become equal once
at most ``k`` characters are deleted from each. A corpus has as many such variants as characters, so two screens first
rule out those that cannot equal another line's. Neither loses a match.

1. ``k`` edits leave one of ``k + 1`` segments intact, so a line that shares no segment with any other is unique.
2. A single edit lies in one window of the line, so only windows whose surroundings recur need their variants.

Lines are compared with the earliest line of each kind of variant and never pair by pair, so a line that occurs in a
third of all documents costs no more per copy than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.llm.rows import unpack_row, pack_row
from spendline.llm.workspace import keep, working_tables
from spendline.operators.frames import prepare_skew_join, with_fields

_LENGTH_STEP = 8


def _with_base_lengths(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add ``base``: lengths rounded down so that lines within the bound share one, and are cut alike by it."""
    length = F.length("line")
    steps = F.sequence(
        F.floor(F.greatest(length - max_edits, F.lit(0)) / _LENGTH_STEP),
        F.floor(length / _LENGTH_STEP),
    )
    return lines.withColumn("base", F.explode(steps)).withColumn(
        "base", (F.col("base") * _LENGTH_STEP).cast("int")
    )


def _keep_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    recurring_keys = rows.groupBy(key).count().filter("count > 1")
    return rows.join(prepare_skew_join(recurring_keys.drop("count")), key, "left_semi")


def _find_candidate_lines(
    documents: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """The ``place`` and text of each ``line`` that shares a segment with another. Only hashes are shuffled to tell."""
    lines = documents.select(
        "version", F.posexplode("lines").alias("line_no", "line")
    ).filter("line != ''")
    width = F.floor(F.col("base") / (max_edits + 1)).cast("int")
    segments = [
        F.xxhash64(
            "base", F.lit(number), F.substr("line", width * number + shift + 1, width)
        )
        for number in range(max_edits)
        for shift in range(-number, number + 1)
    ]
    segments.append(F.xxhash64("base", F.lit(max_edits), F.right("line", width)))
    keyed = _with_base_lengths(lines, max_edits).select(
        "version", "line_no", F.explode(F.array(segments)).alias("key")
    )
    wanted = (
        _keep_duplicate_keys(keyed, "key")
        .groupBy("version")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )
    return (
        documents.join(wanted.hint("shuffle_hash"), "version")
        .withColumn("line_no", F.explode("line_nos"))
        .select(
            F.struct("id", "version", "line_no").alias("place"),
            F.get("lines", "line_no").alias("line"),
        )
        .filter((F.length("line") >= min_chars) & F.col("line").rlike(r"\S"))
    )


def _extract_edit_windows(lines: DataFrame, max_edits: int) -> DataFrame:
    """The parts of each line in which it may differ from a neighbour, each with a hash of its ``surroundings``."""
    if max_edits != 1:
        return lines.select(
            "place", F.lit(0).alias("surroundings"), F.col("line").alias("window")
        )
    width = (F.floor(2 * F.sqrt("base")) + 1).cast("int")
    before = F.col("before")
    after = F.greatest(F.col("base") - F.col("before") - width, F.lit(0))
    windows = (
        _with_base_lengths(lines, max_edits)
        .withColumn(
            "before",
            F.explode(
                F.sequence(F.lit(0), F.greatest(F.col("base") - 1, F.lit(0)), width)
            ),
        )
        .select(
            "place",
            F.xxhash64(
                "base", before, F.left("line", before), F.right("line", after)
            ).alias("surroundings"),
            F.substr("line", before + 1, F.length("line") - before - after).alias(
                "window"
            ),
        )
    )
    return _keep_duplicate_keys(windows, "surroundings")


def _generate_deletion_variants(windows: DataFrame, max_edits: int) -> DataFrame:
    """A hashed ``variant`` for every way to delete up to ``max_edits`` characters, and a hash of their positions."""
    rows = windows.withColumn("cut_0", F.length("window") + 1)
    cuts = []
    for number in range(1, max_edits + 1):
        # Cuts move leftwards, so that each keeps its position in the whole window. A cut at 0 deletes nothing.
        choices = F.sequence(
            F.lit(0), F.greatest(F.col(f"cut_{number - 1}") - 1, F.lit(0))
        )
        cut = F.col(f"cut_{number}")
        shortened = F.when(cut > 0, F.overlay("window", F.lit(""), cut, 1)).otherwise(
            F.col("window")
        )
        rows = rows.withColumn(f"cut_{number}", F.explode(choices)).withColumn(
            "window", shortened
        )
        cuts.append(cut)
    variant = F.xxhash64("site.surroundings", "window")
    positions = F.xxhash64(F.lit(0), *cuts)
    return rows.select("site", variant.alias("variant"), positions.alias("cuts"))


def _find_near_duplicate_lines(windows: DataFrame, max_edits: int) -> DataFrame:
    """The places of the distinct lines that lie within the bound of an earlier one.

    Windows that reach a variant by the same cuts differ only in the deleted characters. Whatever aligns with one of
    them through that variant aligns with all, so the earliest stands for the rest. Two windows in equal surroundings
    have the edit distance of their lines.
    """
    sites = windows.select(F.struct("place", "surroundings").alias("site"), "window")
    variants = _generate_deletion_variants(sites, max_edits)
    earliest = variants.groupBy("variant", "cuts").agg(F.min("site").alias("earlier"))
    candidates = (
        variants.join(earliest, "variant")
        .filter("earlier < site")
        .select("site", "earlier")
        .distinct()
    )
    return (
        candidates.join(sites.toDF("earlier", "earlier_window"), "earlier")
        .join(sites, "site")
        .filter(F.levenshtein("window", "earlier_window", max_edits) >= 0)
        .select("site.place")
    )


def drop_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each line within ``max_edits`` of any earlier line, and add ``n_lines`` and ``dropped_lines``.

    Lines end at line feeds and are numbered from 0. Earlier means by id, null first, and then by line number, so
    repeats inside a document go too. An edit inserts, deletes or replaces one character. Blank lines and those
    shorter than ``min_chars`` stay and displace nothing. Lines of any length are matched; but with a bound above 1
    the variants of a line grow as its length to that power, which suits short lines only.

    Every row comes back, with an empty text if it lost all its lines. A null text stays null and has no lines. Rows
    with the same id and text are one document and get the same result; a hash of the text orders other ties. Other
    columns pass through, except that the results replace columns of their names.
    """
    text = F.col(text_column)
    rows = documents.select(
        pack_row(), F.col(id_column).alias("id"), text.alias("text")
    )
    version = F.xxhash64("id", "text").alias("version")
    lines = F.split("text", "\n").alias("lines")

    with working_tables(documents.sparkSession, "lines") as save:
        suspects = save(
            _find_candidate_lines(
                with_fields(rows, F.struct(version, lines)), max_edits, min_chars
            )
        )
        firsts = save(suspects.groupBy("line").agg(F.min("place").alias("place")))
        near_repeats = _find_near_duplicate_lines(
            save(_extract_edit_windows(firsts, max_edits)), max_edits
        )
        staying = firsts.join(near_repeats, "place", "left_anti")
        dropped = keep(
            suspects.join(staying, "place", "left_anti")
            .groupBy(F.struct("place.id", "place.version").alias("document"))
            .agg(F.sort_array(F.collect_set("place.line_no")).alias("dropped")),
            "dropped-lines",
        )

    # A hash join holds only a partition's line numbers, whereas a merge join would sort the texts.
    keyed = rows.select("row", F.struct("id", version).alias("document"))
    marked = keyed.join(dropped.hint("shuffle_hash"), "document", "left")
    original = F.col("row")[text_column]
    marked = with_fields(marked, F.struct(F.split(original, "\n").alias("lines")))
    kept = F.array_except(F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped")
    rebuilt = F.array_join(
        F.transform(kept, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return unpack_row(
        marked,
        {
            text_column: F.when(F.col("dropped").isNull(), original).otherwise(rebuilt),
            "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
            "dropped_lines": F.coalesce("dropped", F.array().cast("array<int>")),
        },
    )
