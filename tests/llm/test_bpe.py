import json
import os
import random
from itertools import chain, islice, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import bpe, transducer
from starmart.llm.transducer import Encoder, Vocabulary
from starmart.operators.frames import create_small_dataframe
from tests.llm.corpus import create_documents_df, filter_rows_with_id, edge_case_rows
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    "|>",
    "'",
    "'ll",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "\x1c",
    " ",
    "7",
    "é",
    "😀",
]


def tokenizer_path(name: str = bpe.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def encode_in_chunks(encoder: Encoder, text: str, chunk_size: int) -> list[int]:
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return list(chain.from_iterable(encoder.encode(chunks)))


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
    ).map("".join),
    st.integers(1, 30),
)
def test_encoding_matches_reference_for_any_chunk_size(
    encoder, library, text, chunk_size
):
    assert (
        encode_in_chunks(encoder, text, chunk_size)
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "abenrst", " ", " \n", "0123456789", "=-'", "語é"]
)
@pytest.mark.parametrize("ending", ["", "s x", "<|endoftext|>y"])
def test_encoding_matches_reference_for_pretoken_longer_than_lookahead(
    encoder, library, alphabet, ending
):
    text = "go " + "".join(random.Random(8).choices(alphabet, k=30_000)) + ending

    assert (
        encode_in_chunks(encoder, text, 3001)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_for_recently_added_unicode_letters(
    encoder, library
):
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in (0x088F, 0x1C89, 0x10D50, 0x11DE0, 0x323B0)
    )

    assert (
        encode_in_chunks(encoder, text, 100)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_infinite_word_yields_tokens_after_bounded_input(vocabulary, encoder):
    chunks = enumerate(repeat("ab" * 50))

    assert (
        len(
            list(
                islice(
                    chain.from_iterable(encoder.encode(text for _, text in chunks)), 10
                )
            )
        )
        == 10
    )
    assert 100 * next(chunks)[0] < 3 * vocabulary.lookahead + 1000


def test_lookahead_covers_right_to_left_merge_chain():
    with open(tokenizer_path(), encoding="utf-8") as file:
        config = json.load(file)
    merges = ["d e", "c d", "b c", "a b"]
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1] + [
        "de",
        "cd",
        "bc",
        "ab",
    ]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }

    chained_vocabulary = Vocabulary(json.dumps(config))

    assert [tokens[token_id] for token_id in chained_vocabulary.merge(b"abcd")] == [
        "ab",
        "cd",
    ]
    assert [tokens[token_id] for token_id in chained_vocabulary.merge(b"abcde")] == [
        "a",
        "bc",
        "de",
    ]
    assert chained_vocabulary.lookahead == 4


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference(vocabulary, library, token_ids):
    text = "".join(
        transducer.decode(vocabulary, ([token_id] for token_id in token_ids))
    )

    assert text == library.decode(token_ids, skip_special_tokens=False)


def test_documents_round_trip_through_encode_and_decode(spark, vocabulary, library):
    rows = [(1, "".join(EDGE_CASE_FRAGMENTS)), (2, "x" * 100_000), *edge_case_rows()]

    decoded = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), vocabulary), vocabulary
    )

    assert collect_sorted_rows(decoded) == sorted(
        (doc_id, library.encode(text).ids, text)
        for doc_id, text in filter_rows_with_id(rows)
    )


def test_decode_skips_nulls_and_unknown_ids(spark, vocabulary):
    encoded = create_small_dataframe(
        spark,
        [(1, None), (2, [64, None, -1, 99_999, 65])],
        "doc_id long, token_ids array<long>",
    )

    assert collect_sorted_rows(bpe.decode(encoded, vocabulary), "doc_id", "text") == [
        (1, ""),
        (2, "ab"),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(tokenizer_path("word_bpe_49k.json"))
