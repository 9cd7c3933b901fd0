"""Near-duplicate detection: generate candidates from SetSketch registers and verify them on full shingle sets.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Split the registers into LSH bands. Documents that match in a band share a bucket, and buckets with the same
   minimum id (the leader) form a candidate group.
3. Process each candidate group in bounded tiles (pairs of blocks). A task estimates the similarity of documents that
   share a bucket, verifies the likely matches, and emits only the resulting component assignments.
4. If a candidate group exceeds one tile, link within each block first, which connects a large cluster of near
   duplicates in linear time. Then prune documents with too many unique shingles to match any other.
5. Compare the remaining documents across blocks. A component larger than a block is compared only with documents
   whose shingles it sufficiently covers. A document in a smaller component is compared with the other small
   components only if it shares enough shingles with them. This avoids comparing clusters that only share a passage,
   whether there are a few large ones or many small ones.

Bucket sizes are not capped and candidate pairs are never shuffled.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spendline.llm import setsketch
from spendline.llm.bloom import build_bloom_predicate
from spendline.llm.components import connected_components
from spendline.llm.rows import unpack_row, pack_row
from spendline.llm.words import sizes_to_offsets, expand_ranges, shingle_sets
from spendline.llm.workspace import (
    CheckpointFn,
    keep,
    configure_workers,
    working_tables,
)
from spendline.operators.frames import prepare_skew_join

_STANDARD_ERRORS = 5
_ONE_VISITOR_IN = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_width) ** bands``. With the
    defaults, that is 4 in a million at the threshold and 4 in a billion at 0.8. A block holds about
    ``block_documents`` documents, or fewer if their total shingle count exceeds ``block_shingles``.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 64
    band_width: int = 6
    block_documents: int = 512
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if not 1 <= self.bands <= 64:
            raise ValueError(
                "there must be 1 to 64 bands, since a set of bands is held in one long"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_width

    def is_reached[Counts: (np.ndarray, Column)](
        self, intersection: Counts, union: Counts
    ) -> Counts:
        """Return whether ``intersection / union`` meets the threshold, using exact integer arithmetic."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return denominator * intersection >= numerator * union

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to qualify for exact verification."""
        variance = max(self.threshold * (1 - self.threshold), 0.01) / self.registers
        return self.threshold - _STANDARD_ERRORS * sqrt(variance)


def _compute_sketches(
    texts: DataFrame, likeness: SimilarityConfig, whole_sets: bool
) -> DataFrame:
    """Replace ``text`` with ``size``, ``registers`` and ``shingles`` (the full set or its 128-bit digest)."""
    sketch_type = pa.struct(
        {"size": pa.int64(), "registers": pa.binary(), "shingles": pa.list_(pa.int64())}
    )

    def encode_shingles(shingles: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            shingles if whole_sets else xxh3_128_digest(shingles), np.int64
        )

    @F.arrow_udf("size long, registers binary, shingles array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, likeness.shingle_words)
        return pa.array(
            [
                (
                    len(s),
                    setsketch.build_sketch(s, likeness.registers).tobytes(),
                    encode_shingles(s),
                )
                for s in sets
            ],
            sketch_type,
        )

    return (
        texts.withColumn("sketch", sketch("text"))
        .select("*", "sketch.*")
        .drop("text", "sketch")
    )


def _build_candidate_groups(
    representatives: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return one row per document and ``leader`` of its shared buckets, with those buckets' ``bands`` as a bitmask."""
    band_registers = F.substr(
        "registers", F.col("band") * likeness.band_width + 1, F.lit(likeness.band_width)
    )
    banded = representatives.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(likeness.bands - 1)))
    ).select(
        "id",
        F.shiftleft(F.xxhash64(band_registers), 6)
        .bitwiseOR(F.col("band"))
        .alias("bucket"),
    )
    leaders = banded.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("members")
    )
    members = banded.join(prepare_skew_join(leaders.filter("members > 1")), "bucket")
    return members.groupBy("leader", "id").agg(
        F.expr("bit_or(shiftleft(1L, int(bucket & 63))) AS bands")
    )


def _link_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Merge matching components between the tile's row and column blocks, and return the changed assignments."""
    sizes, bands, initial_component, block = (
        tile[name].to_numpy() for name in ("size", "bands", "component", "block")
    )
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(sizes)

    component = initial_component.copy()
    pending = block == tile["column_block"].to_numpy()
    for i in np.flatnonzero(block == tile["row_block"].to_numpy()):
        pending[i] = False
        close_in_size = likeness.is_reached(
            np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        )
        candidates = np.flatnonzero(
            pending
            & (bands & bands[i] != 0)
            & (component != component[i])
            & close_in_size
        )
        if not len(candidates):
            continue
        estimates = setsketch.joint_similarity(
            registers[candidates], registers[i], sizes[candidates], sizes[i]
        )
        candidates = candidates[estimates >= likeness.least_estimate]
        if not len(candidates):
            continue
        shingle_mask = np.zeros(len(encoded.dictionary), bool)
        shingle_mask[shingles[offsets[i] : offsets[i + 1]]] = True
        is_shared = shingle_mask[
            shingles[expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            likeness.is_reached(
                intersection, sizes[i] + sizes[candidates] - intersection
            )
        ]
        if len(matches):
            merged_ids = np.append(component[matches], component[i])
            component[np.isin(component, merged_ids)] = merged_ids.min()
    return pa.table({"node": initial_component, "component": component}).filter(
        initial_component != component
    )


def _load_shingle_sets(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, agg_expr: Column
) -> DataFrame:
    """Return each member document's full shingle set, with ``agg_expr`` computed over its membership rows."""
    candidate_texts = (
        texts.filter(build_bloom_predicate(members, "id")).repartition("id").distinct()
    )
    return _compute_sketches(
        candidate_texts.join(members.groupBy("id").agg(agg_expr), "id"),
        likeness,
        whole_sets=True,
    )


def _links(
    members: DataFrame, texts: DataFrame, tiles: Column, likeness: SimilarityConfig
) -> DataFrame:
    """Replicate each member's full shingle set to its ``tiles`` and return the edges found in each tile.

    ``tiles`` is an array of ``(block, row_block, column_block)`` structs.
    """
    assignment = F.struct("leader", "bands", "component", tiles.alias("tiles"))
    return (
        _load_shingle_sets(
            members, texts, likeness, F.collect_list(assignment).alias("seats")
        )
        .select("size", "registers", "shingles", F.inline("seats"))
        .select(
            "size",
            "registers",
            "shingles",
            "leader",
            "bands",
            "component",
            F.inline("tiles"),
        )
        .groupBy("leader", "row_block", "column_block")
        .applyInArrow(
            lambda tile: _link_tile(tile, likeness), "node long, component long"
        )
    )


def _tile_struct(block: Column, other_block: Column) -> Column:
    row = F.least(block, other_block)
    column = F.greatest(block, other_block)
    return F.struct(
        block.alias("block"), row.alias("row_block"), column.alias("column_block")
    )


def _hash_bucket(choices: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("leader", "id", F.lit(salt)), choices)


def _links_within_blocks(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges within each block, replicating some documents to a second block to connect clusters across blocks."""
    primary = _hash_bucket(F.col("blocks"))
    secondary = _hash_bucket(F.col("blocks"), salt=1)
    is_replicated = (_hash_bucket(F.lit(_ONE_VISITOR_IN), salt=2) == 0) & (
        secondary != primary
    )
    tiles = F.slice(
        F.array(_tile_struct(primary, primary), _tile_struct(secondary, secondary)),
        1,
        1 + is_replicated.cast("int"),
    )
    return _links(members.withColumn("component", F.col("id")), texts, tiles, likeness)


def _explode_shingles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, extra_column: str
) -> DataFrame:
    """Return one row per member ``id`` and ``shingle``, with the document's maximum value of ``extra_column``."""
    sets = _load_shingle_sets(
        members, texts, likeness, F.max(extra_column).alias(extra_column)
    )
    return sets.select("id", extra_column, F.explode("shingles").alias("shingle"))


def _can_reach_threshold(overlap: Column, likeness: SimilarityConfig) -> Column:
    """Return whether ``overlap`` could meet the threshold for a set of ``size`` and one of at least ``smallest``."""
    return likeness.is_reached(
        overlap, F.col("size") + F.greatest(F.col("smallest") - overlap, F.lit(0))
    )


def _prune_isolated_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members that would miss the threshold even if a candidate contained all their non-unique shingles.

    This runs in linear time and removes heavily edited copies and the many documents that only share a passage.
    """
    shingles = _explode_shingles(members, texts, likeness, "rows")
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.sum("rows").alias("rows")
    )
    unique_counts = (
        shingle_counts.filter("rows = 1").groupBy("id").agg(F.count("*").alias("own"))
    )
    min_sizes = prepare_skew_join(
        members.groupBy("leader").agg(F.min("size").alias("smallest"))
    )
    member_stats = members.join(min_sizes, "leader").join(unique_counts, "id", "left")
    return member_stats.filter(
        _can_reach_threshold(F.col("size") - F.coalesce("own", F.lit(0)), likeness)
    ).select(members.columns)


def _find_cross_component_candidates(
    members: DataFrame,
    large_components: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    save: CheckpointFn,
) -> DataFrame:
    """Pair each member with every larger component (``host``) that covers enough of its shingles to allow a match."""
    max_ranks = prepare_skew_join(
        large_components.groupBy("leader").agg(F.max("host_rank").alias("host_rank"))
    )
    probes = save(
        members.join(max_ranks, "leader")
        .filter("rank < host_rank")
        .select(members.columns)
    )
    if probes.isEmpty():
        return probes
    targets = large_components.join(
        probes.select("leader").distinct(), "leader"
    ).selectExpr("leader", "host AS component")
    target_members = save(
        members.join(prepare_skew_join(targets), ["leader", "component"], "left_semi")
    )
    target_shingles = _explode_shingles(
        target_members, texts, likeness, "component"
    ).select(F.col("component").alias("host"), "shingle")
    probe_shingles = _explode_shingles(probes, texts, likeness, "component")
    shared_shingles = probe_shingles.join(
        prepare_skew_join(target_shingles.distinct()), "shingle"
    ).filter("component != host")
    overlaps = probes.join(
        shared_shingles.groupBy("id", "host").agg(F.count("*").alias("shared")), "id"
    )
    is_candidate = F.expr("rank < host_rank") & _can_reach_threshold(
        F.col("shared"), likeness
    )
    return (
        overlaps.join(large_components, ["leader", "host"])
        .filter(is_candidate)
        .select(*members.columns, "host")
    )


def _filter_by_component_overlap(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, save: CheckpointFn
) -> DataFrame:
    """Drop members that share too few shingles with the union of all other components.

    Candidate groups that fit in one block are not filtered, since comparing them in one tile is cheaper than this check.
    """
    group_flags = members.groupBy("leader").agg(
        (F.sum("load") > likeness.block_shingles).alias("crowded")
    )
    flagged_members = save(members.join(prepare_skew_join(group_flags), "leader"))
    if flagged_members.filter("crowded").isEmpty():
        return flagged_members.drop("crowded")
    shingles = save(
        _explode_shingles(
            flagged_members.filter("crowded"), texts, likeness, "component"
        )
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared_shingles = shingles.join(
        prepare_skew_join(shingle_flags.filter("several")), "shingle", "left_semi"
    )
    overlaps = flagged_members.join(
        shared_shingles.groupBy("id").agg(F.count("*").alias("shared")), "id", "left"
    )
    is_candidate = likeness.is_reached(F.coalesce("shared", F.lit(0)), F.col("size"))
    return overlaps.filter(~F.col("crowded") | is_candidate).select(members.columns)


def _links_across_blocks(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig, save: CheckpointFn
) -> DataFrame:
    """Find edges between components across blocks.

    Each component larger than a block (``host``) forms a comparison group with its candidates. Its own (``inner``)
    blocks are compared with the candidates' (``outer``) blocks, and neither side is compared with itself. The smaller
    components of a candidate group share one comparison group, in which all pairs of blocks are compared.
    """
    components = members.groupBy("leader", "component").agg(
        F.struct(F.sum("load").alias("load"), "component").alias("rank"),
        F.min("size").alias("smallest"),
    )
    components = save(components)
    is_large = F.col("rank.load") > likeness.block_shingles
    large_components = components.filter(is_large).withColumnsRenamed(
        {"component": "host", "rank": "host_rank"}
    )
    ranked = members.join(components.drop("smallest"), ["leader", "component"])
    large_members = ranked.filter(is_large).withColumn("host", F.col("component"))
    large_groups = large_members.unionByName(
        _find_cross_component_candidates(
            ranked, large_components, texts, likeness, save
        ),
        allowMissingColumns=True,
    )
    candidates = large_groups.unionByName(
        _filter_by_component_overlap(ranked.filter(~is_large), texts, likeness, save),
        allowMissingColumns=True,
    )
    group_key = F.xxhash64("leader", "host")
    candidates = save(
        candidates.withColumns(
            {"leader": group_key, "inside": F.expr("component <=> host")}
        )
    )

    is_inner = F.col("inside")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block_counts = candidates.groupBy("leader").agg(
        F.ceil(
            F.sum(F.when(is_inner, F.col("load")).otherwise(0))
            / likeness.block_shingles
        ).alias("inner"),
        F.ceil(
            F.sum(F.when(is_inner, 0).otherwise(F.col("load")))
            / likeness.block_shingles
        ).alias("outer"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    block = F.when(is_inner, num_outer + _hash_bucket(num_inner)).otherwise(
        _hash_bucket(num_outer)
    )
    paired_blocks = F.when(
        is_inner | (num_inner == 0), F.sequence(F.lit(0), num_outer - 1)
    ).otherwise(F.sequence(num_outer, num_outer + num_inner - 1))
    assignments = candidates.join(save(block_counts.filter("mixed")), "leader")
    return _links(
        assignments,
        texts,
        F.transform(
            paired_blocks, lambda other_block: _tile_struct(block, other_block)
        ),
        likeness,
    )


def _with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component", F.coalesce("component", node))


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    likeness: SimilarityConfig,
    save: CheckpointFn,
) -> DataFrame:
    """Compute connected components over the representative (smallest id) of each non-empty shingle set."""
    representatives = sketches.groupBy("shingles", "registers").agg(
        F.min("id").alias("id")
    )
    load = F.greatest(
        F.max("size"), F.lit(likeness.block_shingles // likeness.block_documents)
    )
    weights = sketches.groupBy("id").agg(
        load.alias("load"), F.min("size").alias("size"), F.count("*").alias("rows")
    )
    weighted_members = save(
        _build_candidate_groups(representatives, likeness).join(weights, "id")
    )
    block_counts = weighted_members.groupBy("leader").agg(
        F.ceil(F.sum("load") / likeness.block_shingles).alias("blocks")
    )
    members = save(weighted_members.join(prepare_skew_join(block_counts), "leader"))

    components = connected_components(
        _links_within_blocks(members, texts, likeness), save
    )
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    candidates = save(
        _with_component(
            _prune_isolated_members(multi_block_members, texts, likeness),
            components,
            "id",
        )
    )
    cross_block_edges = _links_across_blocks(candidates, texts, likeness, save)
    return connected_components(components.unionByName(cross_block_edges), save)


def find_near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each integer ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if the Jaccard similarity of their word shingle sets, stored as 64-bit hashes, meets the
    threshold. Each connected component is identified by its smallest id, and that document is marked as kept.

    A text shorter than a shingle counts as one shingle; a null or blank text has none and is never linked. Rows with
    the same id are treated as one document, rows with a null id are excluded, and other columns are ignored.
    """
    spark = documents.sparkSession
    configure_workers(spark)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    texts = texts.filter("id IS NOT NULL")
    with working_tables(spark, "near-duplicates") as save:
        sketches = save(_compute_sketches(texts, likeness, whole_sets=False))
        non_empty_sketches = sketches.filter("size > 0")
        representatives = prepare_skew_join(
            non_empty_sketches.groupBy("shingles").agg(F.min("id").alias("first"))
        )
        components = _find_components(texts, non_empty_sketches, likeness, save)
        groups = (
            sketches.join(
                _with_component(representatives, components, "first"),
                "shingles",
                "left",
            )
            .groupBy(F.col("id").alias("doc_id"))
            .agg(
                F.max("size").alias("n_shingles"),
                F.min(F.coalesce("component", "id")).alias("component_id"),
            )
        )
        return keep(
            groups.withColumn("kept", F.col("doc_id") == F.col("component_id")),
            "groups",
        )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, plus all rows with a null id."""
    representatives = find_near_duplicate_groups(
        documents, likeness, id_column, text_column
    ).filter("kept")
    rows = documents.select(pack_row(), F.col(id_column).cast("long").alias("doc_id"))
    deduplicated = rows.join(representatives, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return unpack_row(deduplicated.unionByName(rows.filter("doc_id IS NULL")), {})
