import random
from fractions import Fraction
from itertools import accumulate, combinations, groupby

from starmart.llm.passage_dedup import deduplicate_passages
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    filter_rows_with_id,
    jaccard,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_same_rows


def brute_force_passage_dedup(
    rows: list[tuple[int, str]], min_words: int = 50
) -> list[tuple]:
    paragraph_shingles, first_doc_by_ngram = {}, {}
    for doc_id, text in sorted(rows):
        tokenized_lines, doc_words = list(map(words, text.split("\n"))), words(text)
        for line_words, end in zip(
            tokenized_lines, accumulate(map(len, tokenized_lines))
        ):
            if len(line_words) >= min_words:
                paragraph_shingles[doc_id, text, end - len(line_words), end] = (
                    corpus.shingles(line_words)
                )
        for start in range(len(doc_words) - min_words + 1):
            first_doc_by_ngram.setdefault(
                tuple(doc_words[start : start + min_words]), doc_id
            )
    similar_pairs = (
        pair
        for pair in combinations(paragraph_shingles, 2)
        if jaccard(*map(paragraph_shingles.get, pair)) >= Fraction("0.8")
    )
    components = corpus.reference_components(paragraph_shingles, similar_pairs)

    def deduplicate_document(doc_id: int, text: str) -> tuple:
        doc_words = words(text)
        word_spans = corpus.word_spans(text)
        removed_spans = []
        duplicate_starts = (
            i
            for i in range(len(doc_words))
            if first_doc_by_ngram.get(tuple(doc_words[i : i + min_words]), doc_id)
            < doc_id
        )
        near_duplicate_ranges = [
            node[2:]
            for node, root in components.items()
            if node[:2] == (doc_id, text) and root[0] < doc_id
        ]
        removed_indices = {
            i
            for start, end in [
                *near_duplicate_ranges,
                *((i, i + min_words) for i in duplicate_starts),
            ]
            for i in range(start, end)
        }
        for is_removed, run in groupby(
            range(len(doc_words)), removed_indices.__contains__
        ):
            if is_removed and (run := list(run)):
                removed_spans.append((word_spans[run[0]][0], word_spans[run[-1]][1]))
        for start, end in reversed(removed_spans):
            text = text[:start] + text[end:]
        return doc_id, len(removed_indices), removed_spans, text

    return [deduplicate_document(*row) for row in rows]


def test_removal_of_near_duplicate_paragraphs_and_exact_passages_matches_brute_force(
    spark,
):
    rng = random.Random(4)
    passages = [random_text(rng, length) for length in (35, 49, 50, 51, 80, 200)]
    passages += [f"{random_text(rng, 30)}\n{random_text(rng, 30)}", "la " * 120]
    paragraph_words = random_text(rng, 90).split(" ")

    def generate_text_with_passage() -> str:
        passage_words = rng.choice(passages).split(" ")[rng.choice([0, 0, 0, 20]) :]
        return " ".join(
            [
                random_text(rng, rng.randint(0, 90)),
                *passage_words,
                random_text(rng, rng.randint(0, 90)),
            ]
        )

    texts = [
        *(
            "\n".join(generate_text_with_passage() for _ in range(rng.randint(1, 3)))
            for _ in range(60)
        ),
        *(
            " ".join([*paragraph_words[:45], f"edit{i}", *paragraph_words[46:]])
            for i in range(5)
        ),
        *(replace_random_words(rng, passages[5], 6).title() for _ in range(5)),
        *(random_text(rng, 300) for _ in range(10)),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]

    result_rows = deduplicate_passages(create_documents_df(spark, rows)).collect()

    assert_same_rows(result_rows, brute_force_passage_dedup(filter_rows_with_id(rows)))
    assert sum(row.removed_words == 90 and not row.text for row in result_rows) == 4
