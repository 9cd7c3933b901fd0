"""Tests for the query plans and the corpus pipeline on the sample tables."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendline.llm import plans
from spendline.llm.inputs import SCHEMAS, read_corpus
from spendline.llm.workspace import keep
from tests.llm.support import generate_words, replace_random_words, split_words
from tests.support import make_arrow_table, to_multiset, make_df


@pytest.mark.parametrize(
    "plan, sql",
    [
        (plans.url_verdicts, plans.URL_VERDICTS_SQL),
        (plans.nearest_vectors, plans.NEAREST_VECTORS_SQL),
    ],
    ids=["url_verdicts", "nearest_vectors"],
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql).fetchall()
    assert expected and to_multiset(plan(spark, sample_dir)) == to_multiset(expected)


def test_source_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    rows = plans.source_mix(spark, sample_dir).collect()
    documents = read_corpus(spark, sample_dir, "documents").collect()
    assert {row.doc_id: row.size for row in rows} == {
        row.doc_id: len(split_words(row.text)) for row in documents
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.1
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)


def test_predicts_quality_for_held_out_documents(spark, sample_dir):
    rows = (
        plans.quality_scores(spark, sample_dir)
        .join(read_corpus(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) >= 0.94 * len(is_correct) > 0


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir, "documents")
    rng = random.Random(1)
    high_quality_df = docs_df.join(
        read_corpus(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    ).orderBy("doc_id")
    corpus_words = split_words(" ".join(row.text for row in high_quality_df.collect()))
    line_words = rng.choices(corpus_words, k=400)
    long_line = " ".join(rng.choices(corpus_words, k=40_000))
    # Synthetic rows: clean prose, a copy with one typo, a near-duplicate, corrupted text and edge cases.
    synthetic_rows = [
        (9001, " ".join(line_words)),
        (9002, " ".join(line_words) + "x"),
        (9003, replace_random_words(rng, line_words, 3)),
        (9004, " | ".join(generate_words(rng, 200))),
        *[(9005, long_line)] * 2,
        (9006, None),
        (9007, ""),
        (None, " ".join(rng.choices(corpus_words, k=50))),
    ]
    docs_df = docs_df.union(
        make_df(
            spark,
            [(*row, None, None, None) for row in synthetic_rows],
            SCHEMAS["documents"],
        )
    )
    expected_dtypes = docs_df.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = keep(
            stage(
                spark,
                docs_df.selectExpr("*", "1 AS size", "2 AS row", "3 AS copies"),
                sample_dir,
            ),
            name,
        )
        stage_outputs[name] = docs_df.collect()

    def get_remaining_synthetic_ids(stage_name: str) -> list[int]:
        return sorted(
            row.doc_id
            for row in stage_outputs[stage_name]
            if 9001 <= (row.doc_id or 0) <= 9005
        )

    assert get_remaining_synthetic_ids("quality_classifier") == [
        9001,
        9002,
        9003,
        9005,
        9005,
    ]
    assert get_remaining_synthetic_ids("line_dedup") == [9001, 9003, 9005, 9005]
    assert get_remaining_synthetic_ids("near_dedup") == [9001, 9005]
    assert all(
        row.n_chars == len(row.text)
        for row in stage_outputs["line_dedup"]
        if row.text is not None
    )
    deduped_word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in stage_outputs[name])
        for name in ("near_dedup", "source_mix")
    )
    assert mixed_word_count == pytest.approx(1.5 * deduped_word_count, abs=20_500)
    packed_doc_counts = Counter(
        row.doc_id for row in stage_outputs["packing"] if row.start == 0
    )
    assert packed_doc_counts == Counter(
        row.doc_id for row in stage_outputs["source_mix"]
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.mix_sources, corpus_pipeline.pack_tokens]
)
def test_ranking_and_sampling_are_deterministic_under_task_retries(
    spark, sample_dir, unreliable, stage
):
    docs_df = read_corpus(spark, sample_dir, "documents")
    assert to_multiset(stage(spark, unreliable(docs_df), sample_dir)) == to_multiset(
        stage(spark, docs_df, sample_dir)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
