import random
import re

import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import find_benchmark_items, flag_contaminated
from starmart.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    filter_rows_with_id,
    edge_case_rows,
    random_text,
    shingles,
)
from tests.support import assert_same_rows, final_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows, items) -> set[tuple]:
    matches = set()
    for doc_id, text in filter_rows_with_id(rows):
        doc_shingles = {
            width: shingles(re.findall(r"[^\W_]+", text.lower()), width)
            for width in range(1, 6)
        }
        for item_id, item_text in filter_rows_with_id(items):
            if item_shingles := shingles(re.findall(r"[^\W_]+", item_text.lower())):
                overlap = len(item_shingles & doc_shingles[len(min(item_shingles))])
                matches |= (
                    {(doc_id, item_id, overlap / len(item_shingles))}
                    if 5 * overlap >= 4 * len(item_shingles)
                    else set()
                )
    return matches


@pytest.mark.parametrize("most_broadcast", [1_000_000, 0])
def test_find_benchmark_items_matches_brute_force(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(decontamination, "_MOST_BROADCAST_HASHES", most_broadcast)
    rng = random.Random(5)
    questions = [
        random_text(rng, num_words)
        for num_words in (2, 4, 5, 9, 14, 20, 21, 36, 37, 60, 300)
    ]
    items = [
        *enumerate(questions),
        (3, questions[3]),
        (20, questions[5]),
        (21, None),
        (22, " ?! "),
        (None, "ka"),
    ]

    def generate_contaminated_text() -> str:
        leaked_words = replace_random_words(
            rng, rng.choice(questions), rng.choice([0, 0, 1, 2])
        ).split(" ")[rng.randint(0, 2) :]
        return f"{random_text(rng, rng.choice([0, 30, 2000]))} ({rng.choice([' ', ',\n']).join(leaked_words).upper()}) end"

    rows = [
        *((doc_id, generate_contaminated_text()) for doc_id in range(150)),
        *edge_case_rows(),
    ]
    matches = find_benchmark_items(
        create_documents_df(spark, rows + rows[:20]),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
    )

    assert_same_rows(
        matches.collect(), expected := brute_force_contamination(rows, items)
    )
    assert {0.8, 1.0} < {containment for *_, containment in expected}
    assert not re.search("Python|Pandas|Arrow", final_plan(matches))


@pytest.mark.parametrize("most_broadcast", [1_000_000, 0])
def test_flags_13_gram_overlap_as_contaminated(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(decontamination, "_MOST_BROADCAST_HASHES", most_broadcast)
    # The benchmark items and contaminated documents are synthetic.
    words = [f"w{i}" for i in range(104)]
    items = create_small_dataframe(
        spark, [(1, " ".join(words)), (2, "two and two")], ITEMS_SCHEMA
    )
    ngram_rows = [
        (start, f"so ({',\n'.join(words[start : start + 13]).upper()})")
        for start in range(92)
    ]
    below_threshold_rows = [
        (100, " ".join(words[:12])),
        (101, " ".join([*words[:12], "or", *words[12:24]])),
        (102, None),
    ]
    both_items_row = (103, " ".join([*words[:54], "two and two"]))

    flagged = flag_contaminated(
        create_documents_df(
            spark, [*ngram_rows, *below_threshold_rows, both_items_row]
        ),
        items,
    )

    assert collect_sorted_rows(flagged) == [
        *((doc_id, True, [1], 0.09) for doc_id, _ in ngram_rows),
        *((doc_id, False, [], 0.0) for doc_id, _ in below_threshold_rows),
        (103, True, [1, 2], 1.0),
    ]


def test_returns_flag_for_every_document_even_with_empty_benchmark(spark):
    docs = create_documents_df(
        spark, [(1, "so: what is two and two?"), (2, "what is it"), (3, None)]
    )
    items = create_small_dataframe(
        spark, [(8, "What is two and two"), (7, "two")], ITEMS_SCHEMA
    )

    clean_rows = [(2, False, [], 0.0), (3, False, [], 0.0)]
    assert collect_sorted_rows(flag_contaminated(docs, items)) == [
        (1, True, [7, 8], 1.0),
        *clean_rows,
    ]
    assert collect_sorted_rows(flag_contaminated(docs, items.limit(0))) == [
        (1, False, [], 0.0),
        *clean_rows,
    ]
