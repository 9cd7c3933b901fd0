import random

import pytest

from spendline.llm.line_dedup import drop_duplicate_lines
from tests.llm.support import generate_words
from tests.support import to_multiset, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_dedup(documents: list[tuple], max_edits: int) -> list[tuple]:
    seen, rows = [], []
    for doc_id, text in sorted(documents):
        lines, dropped = text.split("\n"), []
        for line_index, line in enumerate(lines):
            if line.strip():
                dropped += [line_index] * any(
                    is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen
                )
                seen.append(line)
        rows.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in dropped),
                len(lines),
                dropped,
            )
        )
    return rows


def apply_random_edits(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits, longest", [(0, 30), (1, 130), (2, 26)])
def test_matches_brute_force_at_every_length(spark, max_edits, longest):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("aabcé 😀", k=length)) for length in range(longest)
    ]
    lines = [apply_random_edits(rng, line) for line in originals * 8]
    rng.shuffle(lines)
    documents = [
        (-start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]
    deduplicated = drop_duplicate_lines(
        make_df(spark, documents, DOCUMENTS_SCHEMA), max_edits
    )
    assert sorted(map(tuple, deduplicated.collect())) == brute_force_dedup(
        documents, max_edits
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_line = " ".join(generate_words(random.Random(1), 30_000))
    cases = [
        (None, "shared footer", "shared footer"),
        (1, None, None),
        (2, "", ""),
        (
            3,
            "ok\n\n    \nshared footer!\nfirst words\n\n    \nfirst words\nok",
            "ok\n\n    \nfirst words\n\n    \nok",
        ),
        (4, "a repeated row", "a repeated row"),
        (4, "a repeated row", "a repeated row"),
        (5, long_line, long_line),
        (6, long_line[:100_000] + long_line[100_001:], ""),
        (7, "\n".join(["again and again"] * 20_000), "again and again"),
    ]
    documents = make_df(
        spark,
        [(*case, 1, 2) for case in cases],
        f"{DOCUMENTS_SCHEMA}, lines string, id int, n_lines int",
    )
    deduplicated = drop_duplicate_lines(documents, min_chars=3)
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "lines",
        "id",
        "n_lines",
        "dropped_lines",
    ]
    assert to_multiset(deduplicated, "doc_id", "text", "lines", "id") == to_multiset(
        [(doc_id, expected, expected, 1) for doc_id, _, expected in cases]
    )


def test_deduplicates_lines_across_documents_with_same_id(spark):
    deduplicated = drop_duplicate_lines(
        make_df(
            spark,
            [(1, "in both\nonly here"), (1, "in both\nelsewhere")],
            DOCUMENTS_SCHEMA,
        )
    )
    assert sorted(
        "\n".join(row.text for row in deduplicated.collect()).split("\n")
    ) == ["elsewhere", "in both", "only here"]


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(make_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
