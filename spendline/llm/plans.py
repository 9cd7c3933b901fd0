"""Predefined plans that run the corpus operators on a directory of tables with production settings.

A plan is a function of ``(spark, data_dir)``. Where its result can be expressed exactly in SQL, an adjacent ``*_SQL``
constant provides the DuckDB reference query used by the tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.llm import mixing
from spendline.llm.inputs import read_corpus
from spendline.llm.line_dedup import drop_duplicate_lines
from spendline.llm.maxscore import quantize, find_top_matches
from spendline.llm.near_dedup import find_near_duplicate_groups
from spendline.llm.packing import pack_pieces
from spendline.llm.quality import label_probability, train_classifier
from spendline.llm.tokens import tokenize_into_pieces
from spendline.llm.url_filter import apply_url_rules
from spendline.llm.workspace import keep
from spendline.operators.frames import create_literal_df

SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
VECTOR_SCALE = 1024
QUERY_STRIDE = 100
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 0
FOLDS = 5
MIN_QUALITY = 0.3


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Train a classifier on labels outside the holdout set and return the probability that ``text`` is high quality."""
    return label_probability(
        train_classifier(documents, labels.filter(~_is_held_out()), "quality"),
        F.col("text"),
    )


def mix_by_source(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their ``copies`` in the production mix, and the per-source targets.

    The input must have ``source`` and ``size`` columns.
    """
    documents = keep(documents, "sizes")
    sources = keep(
        documents.groupBy("source").agg(F.sum("size").alias("size")), "sources"
    )
    weighted_sources = keep(
        mixing.with_cyclic_weights(sources, "source", SOURCE_WEIGHTS), "weights"
    )
    targets = mixing.with_targets(weighted_sources, MIX_SHARE, MAX_COPIES)
    return mixing.balance_mix(documents, {"source": targets}, MAX_COPIES), targets


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for production sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_into_pieces(documents, tokenizer_file, SEQUENCE_TOKENS, END_ID)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT rule, verdict, split_part(rule, '/', 1) AS site, rule[strpos(rule, '/'):] AS prefix
    FROM (VALUES {", ".join(map(str, SITE_RULES))}) AS listed(rule, verdict)),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching site rule. Unmatched pages are allowed."""
    rules = create_literal_df(spark, SITE_RULES, "rule string, verdict string")
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % {QUERY_STRIDE} = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantized inner product, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        quantize(F.col("embedding"), VECTOR_SCALE).alias("weights"),
    )
    queries = vectors.filter(F.col("id") % QUERY_STRIDE == 0)
    return find_top_matches(queries, vectors, k=10, skip_own_id=True).withColumnRenamed(
        "id", "vec_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and report which were removed from each document."""
    return drop_duplicate_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = read_corpus(spark, data_dir, "documents")
    mixed, targets = mix_by_source(
        documents.select(
            "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
        )
    )
    sources = targets.select(
        F.col("source").alias("name"), F.col("size").alias("source_size"), "target"
    )
    return mixed.join(sources, F.expr("source <=> name")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = build_token_pieces(read_corpus(spark, data_dir, "documents"))
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. A fifth of the documents are held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    score = quality_score(documents, read_corpus(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
