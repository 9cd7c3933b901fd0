import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendline.llm import near_dedup, setsketch
from spendline.llm.components import connected_components
from spendline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spendline.llm.workspace import working_tables
from tests.llm.support import (
    generate_words,
    get_shingles,
    smallest_reachable,
    replace_random_words,
)
from tests.support import to_multiset, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_corpus() -> list[tuple]:
    """Generate a near-threshold cluster, an overlapping chain, pairs at and just below the threshold, and edge cases."""
    rng = random.Random(7)
    cluster, chain, boundary, long_doc = (
        generate_words(rng, count) for count in (120, 260, 104, 40_000)
    )
    texts = [replace_random_words(rng, cluster, rng.randint(1, 4)) for _ in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 160, 10)]
    texts += [" ".join(boundary), " ".join(boundary[:79]), " ".join(boundary[26:])]
    texts += [
        " ".join(long_doc),
        replace_random_words(rng, long_doc, 300),
        *[texts[0].upper()] * 3,
    ]
    texts += [None, None, "", " \n", "two words", "Two\twords", "two"]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


def brute_force_clusters(documents: list[tuple]) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in documents}
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if shingles[src]
        and 100 * len(shingles[src] & shingles[dst])
        >= 75 * len(shingles[src] | shingles[dst])
    ]
    clusters = smallest_reachable(list(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


@pytest.mark.parametrize("block_documents", [512, 12, 4])
def test_clusters_match_brute_force(spark, block_documents):
    documents = generate_corpus()
    expected = brute_force_clusters(documents)
    assert 20 < sum(is_kept for *_, is_kept in expected) < len(expected) - 50
    actual = find_near_duplicate_groups(
        make_df(spark, documents, DOCUMENTS_SCHEMA),
        SimilarityConfig(block_documents=block_documents),
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_large_disconnected_clusters_in_same_buckets_are_not_compared(
    spark, monkeypatch
):
    rng, tile_assignment_counts = random.Random(3), []
    passage = generate_words(rng, 100)
    templates = [passage + generate_words(rng, 20) for _ in range(3)]
    texts = [
        " ".join(template + generate_words(rng, 1))
        for _ in range(300)
        for template in templates
    ]
    documents = list(enumerate(texts))
    original_links = near_dedup._links

    def links_spy(members, texts, tiles, config):
        tile_assignment_counts.append(members.select(F.explode(tiles)).count())
        return original_links(members, texts, tiles, config)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    actual = find_near_duplicate_groups(
        make_df(spark, documents, DOCUMENTS_SCHEMA),
        SimilarityConfig(block_documents=30),
    )
    assert to_multiset(actual) == to_multiset(brute_force_clusters(documents))
    within_blocks, across_blocks = tile_assignment_counts
    assert (actual.filter("kept").count(), within_blocks > 0, across_blocks) == (
        3,
        True,
        0,
    )


def test_finds_single_edge_into_large_cluster(spark):
    rng = random.Random(4)
    passage, left, right, tail = (
        generate_words(rng, count) for count in (100, 20, 20, 60)
    )
    texts = [
        " ".join(passage + suffix + generate_words(rng, 1))
        for _ in range(200)
        for suffix in (left, right)
    ]
    # The first text connects the two clusters. The last is a near-duplicate only of the text before it.
    texts += [
        " ".join(passage + left[:8]),
        " ".join(passage + right + tail[:30]),
        " ".join(passage + right + tail),
    ]
    documents = list(enumerate(texts))
    actual = find_near_duplicate_groups(
        make_df(spark, documents, DOCUMENTS_SCHEMA),
        SimilarityConfig(block_documents=10),
    )
    assert to_multiset(actual) == to_multiset(brute_force_clusters(documents))
    assert actual.filter("kept").count() == 1


def test_documents_sharing_only_a_passage_are_not_compared_across_blocks(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(2), []
    passage = generate_words(rng, 70)
    documents = [
        (doc_id, " ".join(passage + generate_words(rng, 20))) for doc_id in range(200)
    ]
    original_links_across_blocks = near_dedup._links_across_blocks

    def links_across_blocks_spy(members, *args):
        candidate_counts.append(members.count())
        return original_links_across_blocks(members, *args)

    monkeypatch.setattr(near_dedup, "_links_across_blocks", links_across_blocks_spy)
    actual = find_near_duplicate_groups(
        make_df(spark, documents, DOCUMENTS_SCHEMA),
        SimilarityConfig(block_documents=20),
    )
    assert (actual.filter("kept").count(), candidate_counts) == (200, [0])


def test_small_clusters_sharing_a_passage_are_compared_across_blocks_only_for_missing_edges(
    spark, monkeypatch
):
    rng, components_per_call = random.Random(8), []
    passage = generate_words(rng, 140)
    originals = [passage + generate_words(rng, 60) for _ in range(60)]
    documents = list(
        enumerate(
            " ".join(words[:length]) for words in originals for length in (200, 199)
        )
    )
    original_links = near_dedup._links

    def links_spy(members, *args):
        components_per_call.append(dict(members.select("id", "component").collect()))
        return original_links(members, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    actual = find_near_duplicate_groups(
        make_df(spark, documents, DOCUMENTS_SCHEMA), SimilarityConfig(block_documents=8)
    )
    assert to_multiset(actual) == to_multiset(brute_force_clusters(documents))
    _, component_by_id = components_per_call
    assert 0 < len(component_by_id) < len(documents) / 5
    assert all(
        component != component_by_id[doc_id ^ 1]
        for doc_id, component in component_by_id.items()
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same text"),
        (3, None),
        (4, None),
        (None, "a"),
        (None, "b"),
    ]
    documents = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{DOCUMENTS_SCHEMA}, kept string, row string",
    )
    assert to_multiset(drop_near_duplicates(documents)) == to_multiset(
        [(*row, "x", "y") for row in rows[:1] + rows[3:]]
    )
    assert drop_near_duplicates(documents.limit(0)).collect() == []


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(200, 260)),
        (7, 7),
        (900, 900),
    ]
    with working_tables(spark, "test") as materialize:
        actual = dict(
            connected_components(
                make_df(spark, edges, "a long, b long"), materialize
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    left, right, empty = (
        setsketch.build_sketch(subset, 64)
        for subset in (elements[:3000], elements[2000:], elements[:0])
    )
    assert (
        setsketch.merge(setsketch.merge(left, right), empty)
        == setsketch.build_sketch(elements, 64)
    ).all()


@pytest.mark.parametrize(
    "shared, left_only, right_only", [(300, 50, 50), (3, 1, 0), (200, 700, 100)]
)
def test_joint_estimate_is_unbiased_and_no_worse_than_minhash(
    shared, left_only, right_only
):
    sets = np.random.default_rng(1).integers(
        0, 2**64, (300, left_only + shared + right_only), np.uint64
    )
    sides = sets[:, : left_only + shared], sets[:, left_only:]
    registers = [
        np.array([setsketch.build_sketch(elements, 384) for elements in side])
        for side in sides
    ]
    estimates = setsketch.joint_similarity(
        *registers, *(np.full(300, side.shape[1]) for side in sides)
    )
    true_jaccard = shared / sets.shape[1]
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(true_jaccard * (1 - true_jaccard) / 384)
