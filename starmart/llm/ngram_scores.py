"""Stupid Backoff language model scoring (Brants et al., 2007), implemented as aggregations and joins.

For each order, the documents' n-grams are exploded and hash-partitioned. Each partition is aggregated into its part
of the count table, then joined to the exploded n-grams to look up their counts. The counts are joined back to their
documents, where backoff is applied and the word scores are summed.

Shuffling one row per n-gram would move many times the size of the corpus. Instead, each row holds the distinct
n-grams of one *block* of documents in one partition, as packed columns. This also avoids hot keys: even the most
frequent n-gram is sent only once per block. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.steps import working_tables, written
from starmart.llm.texts import (
    arrow_schema,
    extend_hash,
    map_blocks,
    sequence_indices,
    sequence_positions,
    run_starts,
    split_words,
    prepare_texts,
    word_hashes,
)
from starmart.operators.frames import union_all

# Approximate maximum number of input n-grams per count table partition, regardless of corpus size.
NGRAMS_PER_PARTITION = 1_000_000

_BLOCKS_SCHEMA = (
    "n_words long, doc_ids binary, lengths binary, vocabulary binary, codes binary"
)
_EXPLODED_SCHEMA = "partition long, block long, ngrams binary, counts binary"
_COUNTS_SCHEMA = "partition long, ngrams binary, counts binary"
_JOINED_SCHEMA = "block long, partition long, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log10_score double"
)


class NgramModel(NamedTuple):
    """N-gram count tables, one per order starting at 1, with their partition count and the corpus word count."""

    tables: list[DataFrame]
    partitions: int
    n_words: int


def count_ngrams(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count all n-grams of up to ``order`` words to build a model for scoring other documents."""
    with working_tables(docs.sparkSession) as store:
        blocks = store(_word_blocks(docs))
        n_words, partitions = _size(blocks)
        tables = [
            written(_build_count_table(_partition_ngrams(blocks, n, partitions), 1))
            for n in range(1, order + 1)
        ]
    return NgramModel(tables, partitions, n_words)


def score_documents(
    docs: DataFrame,
    model: NgramModel | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each document with ``model``, or by default with leave-one-out counts from ``docs`` up to ``order``.

    Text is lowercased and split on ASCII whitespace. A word's score is the relative frequency of the longest known
    n-gram ending at that word, multiplied by ``backoff`` for each context word dropped. Words at the start of a text
    are not penalized for their shorter context. Unknown words get a count of 1. Duplicate rows are treated as
    separate documents.

    Returns ``doc_id``, ``n_words``, ``n_backoffs``, ``n_unknown``, the total ``log10_score`` and the ``perplexity``.
    A text without words has a total of 0 and a null perplexity.
    """
    order = len(model.tables) if model else order
    with working_tables(docs.sparkSession) as store:
        blocks = store(_word_blocks(docs))
        n_words, partitions = (
            (model.n_words, model.partitions) if model else _size(blocks)
        )
        joined = []
        for n in range(1, order + 1):
            exploded = _partition_ngrams(blocks, n, partitions)
            # Singleton n-grams appear in no other document, so leave-one-out scoring can prune them.
            table = (
                model.tables[n - 1]
                if model
                else _build_count_table(exploded, least_count=2)
            )
            cogrouped = exploded.groupBy("partition").cogroup(
                table.groupBy("partition")
            )
            joined.append(
                store(
                    cogrouped.applyInArrow(_join_partition, _JOINED_SCHEMA)
                ).withColumn("n", F.lit(n))
            )

        leave_one_out = model is None
        output_schema = arrow_schema(_SCORES_SCHEMA)

        def score(block: pa.Table, counts: pa.Table) -> pa.Table:
            columns = _score_block(
                block.to_pylist()[0], counts, order, backoff, n_words, leave_one_out
            )
            return pa.table(columns, schema=output_schema)

        scores = (
            blocks.groupBy("block")
            .cogroup(union_all(joined).groupBy("block"))
            .applyInArrow(score, _SCORES_SCHEMA)
        )
        return written(scores).withColumn(
            "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
        )


def _word_blocks(docs: DataFrame) -> DataFrame:
    """Pack each block of documents into one row with a unique id and dictionary-encoded word hashes."""

    def pack_block(block: pa.RecordBatch) -> list:
        words = split_words(pc.utf8_lower(block["text"]))
        columns = (
            block["doc_id"].to_numpy(),
            words.lengths,
            word_hashes(words.vocabulary),
            words.codes,
        )
        return [[len(words.codes)], *([_pack(column)] for column in columns)]

    return map_blocks(prepare_texts(docs), pack_block, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _size(blocks: DataFrame) -> tuple[int, int]:
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    return n_words, max(1, math.ceil(n_words / NGRAMS_PER_PARTITION))


def _ngrams(block: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of the block's n-grams for n = 1, 2, ..."""
    words = _unpack(block["vocabulary"]).view(np.uint64)[_unpack(block["codes"])]
    remaining_context = sequence_positions(_unpack(block["lengths"]))
    hashes = words
    while True:
        ends = np.flatnonzero(remaining_context >= 0)
        yield ends, hashes[ends]
        remaining_context = remaining_context - 1
        hashes = extend_hash(np.roll(hashes, 1), words)


def _partition_ngrams(blocks: DataFrame, n: int, partitions: int) -> DataFrame:
    """Count each block's distinct n-grams, sort them by hash and partition them into equal hash ranges."""
    output_schema = arrow_schema(_EXPLODED_SCHEMA)

    def explode_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            _, hashes = next(islice(_ngrams(block), n - 1, None))
            ngrams, counts = np.unique(hashes, return_counts=True)
            partition = (ngrams >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(
                32
            )
            bounds = pairwise([*np.flatnonzero(run_starts(partition)), len(ngrams)])
            rows = [
                (
                    int(partition[a]),
                    block["block"],
                    _pack_sorted(ngrams[a:b]),
                    _pack(counts[a:b]),
                )
                for a, b in bounds
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=output_schema)

    return blocks.mapInArrow(explode_ngrams, _EXPLODED_SCHEMA)


def _build_count_table(exploded: DataFrame, least_count: int) -> DataFrame:
    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams = np.concatenate(
            [_unpack_sorted(packed) for packed in rows["ngrams"].to_pylist()]
        )
        order = np.argsort(ngrams)
        starts = np.flatnonzero(run_starts(ngrams[order]))
        totals = np.add.reduceat(_unpack_all(rows["counts"])[order], starts)
        is_frequent = totals >= least_count
        columns = {
            "ngrams": [_pack_sorted(ngrams[order[starts[is_frequent]]])],
            "counts": [_pack(totals[is_frequent])],
        }
        return pa.table({"partition": rows["partition"][:1]} | columns)

    return exploded.groupBy("partition").applyInArrow(sum_counts, _COUNTS_SCHEMA)


def _join_partition(exploded: pa.Table, table: pa.Table) -> pa.Table:
    """Left join one partition's n-grams to its counts. Counts stay in n-gram order, so the hashes are omitted."""
    known = (
        _unpack_sorted(table["ngrams"][0].as_py())
        if len(table)
        else np.empty(0, np.uint64)
    )
    # Append a zero-count sentinel for n-grams that sort after all known ones.
    known = np.append(known, ~np.uint64(0))
    totals = np.append(_unpack_all(table["counts"]), 0)
    packed_counts = []
    for ngrams in map(_unpack_sorted, exploded["ngrams"].to_pylist()):
        indices = np.searchsorted(known, ngrams)
        packed_counts.append(
            _pack(np.where(known[indices] == ngrams, totals[indices], 0))
        )
    return exploded.select(["block", "partition"]).append_column(
        "counts", pa.array(packed_counts, pa.binary())
    )


def _score_block(
    block: dict,
    joined: pa.Table,
    order: int,
    backoff: float,
    n_words: int,
    leave_one_out: bool,
) -> list:
    lengths = _unpack(block["lengths"])
    joined = joined.sort_by("partition")
    doc_indices = sequence_indices(lengths)
    context_counts = np.maximum(n_words - leave_one_out * lengths, 1)[doc_indices]
    frequencies = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int64)
    for n, (ends, hashes) in enumerate(islice(_ngrams(block), order), 1):
        sort_indices = np.argsort(hashes, kind="stable")
        ends = ends[sort_indices]
        is_new = run_starts(hashes[sort_indices])
        counts = np.zeros(len(doc_indices), np.int64)
        counts[ends] = _unpack_all(joined["counts"].filter(pc.equal(joined["n"], n)))[
            np.cumsum(is_new) - 1
        ]
        if leave_one_out:
            run_ids = np.cumsum(is_new | run_starts(doc_indices[ends])) - 1
            counts[ends] -= np.bincount(run_ids)[run_ids]
        seen = counts > 0
        frequencies[seen], matched_order[seen] = (
            counts[seen] / np.maximum(context_counts, counts)[seen],
            n,
        )
        context_counts = np.roll(counts, 1)

    backoffs = np.minimum(sequence_positions(lengths) + 1, order) - np.maximum(
        matched_order, 1
    )
    word_metrics = (
        backoffs,
        matched_order == 0,
        np.log10(frequencies) + backoffs * math.log10(backoff),
    )
    n_backoffs, n_unknown, scores = (
        np.bincount(doc_indices, values, len(lengths)) for values in word_metrics
    )
    return [
        _unpack(block["doc_ids"]),
        lengths,
        n_backoffs.astype(np.int64),
        n_unknown.astype(np.int64),
        scores,
    ]


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance makes unused high bytes compress well."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(_unpack, column.to_pylist())])


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed).view(np.uint64))
