"""Utilities for batching text into size-bounded Arrow blocks and for vectorized tokenization and shingling."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: flattened ``codes`` index ``vocabulary``, and ``lengths`` counts the words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string.

    As a side effect, caps the session's Arrow batch size at ``BLOCK_BYTES`` to bound worker memory.
    """
    spark = docs.sparkSession
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BLOCK_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES)
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized blocks, targeting ``BLOCK_BYTES`` of ``text`` per block."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        num_blocks = max(1, round(end_offsets[-1] / BLOCK_BYTES))
        boundaries = np.unique(
            np.searchsorted(
                end_offsets,
                np.linspace(0, end_offsets[-1], num_blocks + 1),
                side="right",
            )
        )
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def map_blocks(
    texts: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of rows. It must return one column per field in ``schema``."""
    output_schema = arrow_schema(schema)
    return texts.mapInArrow(
        lambda batches: (
            pa.record_batch(list(func(b)), schema=output_schema)
            for b in split_into_blocks(batches)
        ),
        schema,
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hash of each sequence after appending one value."""
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + values


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each element in a flattened array of sequences."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sequence_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each flattened element's position within its parent sequence."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def list_column(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flattened values and per-list lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_column(matrix: np.ndarray) -> pa.ListArray:
    return list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + sequence_indices(words.lengths) * width] = (
        word_hashes(words.vocabulary)[words.codes]
    )
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = extend_hash(hashes, padded[offset : offset - width])
    starts = np.cumsum(words.lengths + width) - words.lengths - width
    ends = starts + np.maximum(words.lengths - width + 1, words.lengths > 0)
    sorted_shingles = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [
        shingles[run_starts(shingles)].view(np.int64) for shingles in sorted_shingles
    ]
