"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the last
return the ``documents`` schema and drop any extra columns. No stage fails on nulls, empty or very long texts,
duplicate rows or an empty table; see each stage's operator for how these cases are handled.

    spark-submit corpus_pipeline.py --data <folder of tables> --output <new folder for the sequences>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.llm import plans
from spendline.llm.inputs import read_corpus
from spendline.llm.line_dedup import drop_duplicate_lines
from spendline.llm.mixing import explode_copies, word_count
from spendline.llm.near_dedup import drop_near_duplicates
from spendline.llm.packing import assemble_sequences, pack_pieces
from spendline.llm.workspace import keep, working_tables
from spendline.session import open_session

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop documents that score below the threshold."""
    score = plans.quality_score(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.select(_COLUMNS).filter(score >= plans.MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence, and drop documents that become blank as a result."""
    deduped_df = drop_duplicate_lines(docs.select(_COLUMNS))
    is_emptied = (F.array_size("dropped_lines") > 0) & ~F.col("text").rlike(r"\S")
    return (
        deduped_df.filter(~is_emptied)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs.select(_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Repeated documents keep their original id."""
    mixed_df, _ = plans.mix_by_source(
        docs.select(*_COLUMNS, word_count(F.col("text")).alias("size"))
    )
    return explode_copies(mixed_df).select(_COLUMNS)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, assigned sequence and offset in that sequence."""
    return pack_pieces(plans.build_token_pieces(docs), plans.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet under ``spark.checkpoint.dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with working_tables(spark, "stages") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the training sequences"
    )
    args = parser.parse_args()
    pieces_df = run(open_session("corpus pipeline"), args.data)
    assemble_sequences(
        pieces_df, plans.SEQUENCE_TOKENS, pad_id=plans.END_ID
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
