import random
import re
from fractions import Fraction

import pytest

from starmart.llm import line_dedup
from starmart.llm.line_dedup import deduplicate_lines, remove_similar_lines
from starmart.llm.steps import written
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    Rows,
    create_documents_df,
    replace_random_words,
    filter_rows_with_id,
    jaccard,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, final_plan, collect_sorted_rows


def brute_force_line_dedup(rows: Rows, threshold: Fraction) -> list[tuple]:
    tokenized_lines = [
        (doc_id, line_no, set(line.encode().split()))
        for doc_id, text in filter_rows_with_id(rows)
        for line_no, line in enumerate(text.split("\n"))
    ]

    def has_no_earlier_match(doc_id: int, line_no: int, line: str) -> bool:
        tokens = set(line.encode().split())
        return not any(
            candidate[:2] < (doc_id, line_no)
            and jaccard(tokens, candidate[2]) >= threshold
            for candidate in tokenized_lines
        )

    results = []
    for doc_id, text in rows:
        if doc_id is not None:
            lines = [] if text is None else text.split("\n")
            retained_lines = [
                line
                for line_no, line in enumerate(lines)
                if has_no_earlier_match(doc_id, line_no, line)
            ]
            results.append(
                (
                    doc_id,
                    len(lines),
                    len(lines) - len(retained_lines),
                    None if text is None else "\n".join(retained_lines),
                )
            )
    return results


@pytest.mark.parametrize(
    ("threshold", "chunk_lines"), [("0.8", 8), ("0.5", line_dedup.CHUNK_LINES)]
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, threshold, chunk_lines):
    monkeypatch.setattr(line_dedup, "CHUNK_LINES", chunk_lines)
    rng = random.Random(1)
    base_lines = [
        random_text(rng, length) for length in (1, 2, 4, 5, 9, 10, 20, 45, 150, 400)
    ]

    def generate_line_variant() -> str:
        tokens = replace_random_words(
            rng, rng.choice(base_lines), rng.choice([0, 1, 1, 2, 5, 20])
        ).split(" ")
        return rng.choice([" ", "\t", "  "]).join(tokens[rng.choice([0, 0, 1, 3]) :])

    rows = [
        (doc_id, "\n".join(generate_line_variant() for _ in range(rng.randint(1, 8))))
        for doc_id in range(90)
    ] + edge_case_rows()
    rng.shuffle(rows)

    result_df = deduplicate_lines(create_documents_df(spark, rows), float(threshold))

    assert_same_rows(
        result_df.collect(), brute_force_line_dedup(rows, Fraction(threshold))
    )
    assert not re.search("Python|Pandas|Arrow", final_plan(result_df))


def test_threshold_is_inclusive_and_other_columns_are_preserved(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a b c d"), (2, "a b c d e\n\na b c x"), (3, "f e d c b a"), (4, None)],
    )

    result_df = remove_similar_lines(docs_df, keep_blank=False)

    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df) == [
        (1, "a b c d", *CLASHING_COLUMNS),
        (2, "\na b c x", *CLASHING_COLUMNS),
    ]


def test_frequency_table_is_a_subquery_and_not_projected_per_row(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])

    plan = final_plan(
        line_dedup._build_line_signatures(
            docs_df,
            written(line_dedup._build_frequency_table(docs_df)),
            Fraction("0.8"),
        )
    )

    assert "Subquery" in plan and " AS levels" not in plan


def test_large_near_duplicate_cluster_is_deduplicated_within_chunks(spark, monkeypatch):
    rng = random.Random(2)
    original_search = line_dedup._with_earlier_match
    doc_counts = []
    base_line = random_text(rng, 60)
    rows = [
        (doc_id, replace_random_words(rng, base_line, rng.randint(1, 2)))
        for doc_id in range(3000)
    ]

    def count_and_search(lines_df, *args):
        doc_counts.append(lines_df.select("doc_id").distinct().count())
        return original_search(lines_df, *args)

    monkeypatch.setattr(line_dedup, "CHUNK_LINES", 200)
    monkeypatch.setattr(line_dedup, "_with_earlier_match", count_and_search)

    assert collect_sorted_rows(
        deduplicate_lines(create_documents_df(spark, rows)).where("n_removed = 0"),
        "doc_id",
    ) == [(0,)]
    assert doc_counts[0] == 3000 and doc_counts[1] < 15


def test_length_filter_prunes_candidates_that_share_a_token(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CHUNK_LINES", 4)
    signatures_df = spark.range(6).selectExpr(
        "id AS doc_id",
        "0 AS line_no",
        "0L AS version",
        "shiftleft(10L, 2 * int(id)) AS size",
        "array(shiftleft(20L, 56)) AS prefix",
        "0L AS low_bits",
        "0L AS high_bits",
    )

    assert line_dedup._candidate_postings(
        signatures_df, Fraction("0.8"), written
    ).isEmpty()


def test_similar_lines_match_across_power_of_two_length_boundaries(spark):
    size_pairs = [
        (size, size - delta)
        for size in range(2, 165)
        for delta in {1, size // 5, size // 5 + 1}
    ]
    line_pairs = [
        [" ".join(f"{doc_id}.{i}" for i in range(size)) for size in pair]
        for doc_id, pair in enumerate(size_pairs)
    ]
    rows = [
        (doc_id, "\r\n".join(pair if doc_id % 2 else reversed(pair)))
        for doc_id, pair in enumerate(line_pairs)
    ]

    removed_counts = collect_sorted_rows(
        deduplicate_lines(create_documents_df(spark, rows)), "doc_id", "n_removed"
    )

    assert removed_counts == [
        (doc_id, int(5 * shorter >= 4 * longer))
        for doc_id, (longer, shorter) in enumerate(size_pairs)
    ]
