"""Encode documents as BPE token ids and decode them back to text."""

import os
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import transducer
from starmart.llm.texts import split_into_blocks, list_column, prepare_texts
from starmart.llm.transducer import Encoder, Vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Texts and id lists are streamed through the transducer in chunks of this length.
_CHUNK_SIZE = 16_384


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer's JSON file, by default from ``TOKENIZER_DIR``. Only the driver needs access to the file."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return Vocabulary(file.read())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each ``doc_id`` with the ``token_ids`` of its full text. Null or empty text gives an empty array.

    No special tokens are inserted, and there is no padding or truncation. An added token that appears literally in
    the text, such as an end-of-text marker, is encoded as its id.
    """

    def encode_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for block in split_into_blocks(batches):
            ids, end_offsets = array("i"), []
            for text in block["text"].to_pylist():
                for chunk_ids in encoder.encode(_chunks(text)):
                    ids += chunk_ids
                end_offsets.append(len(ids))
            token_ids = list_column(
                np.frombuffer(ids, np.int32), np.diff(end_offsets, prepend=0)
            )
            yield pa.record_batch([block["doc_id"], token_ids], ["doc_id", "token_ids"])

    return prepare_texts(docs).mapInArrow(
        encode_rows, "doc_id long, token_ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` with the decoded ``text``. Nulls and unknown ids decode to empty strings."""

    def decode_ids(ids: pa.ListScalar) -> str:
        non_null_ids = (
            ids.values.drop_null().to_numpy() if ids.is_valid else np.empty(0, np.int32)
        )
        return "".join(transducer.decode(vocabulary, _chunks(non_null_ids)))

    def decode_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "text", pa.array(map(decode_ids, batch["token_ids"]), pa.string())
            )

    rows = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(token_ids AS array<int>) AS token_ids"
    )
    return rows.mapInArrow(
        decode_rows, "doc_id long, token_ids array<int>, text string"
    )


def _chunks(items: Sequence) -> Iterator[Sequence]:
    return (
        items[start : start + _CHUNK_SIZE]
        for start in range(0, len(items), _CHUNK_SIZE)
    )
