"""Detect duplicate passages that are embedded in other paragraphs or span several.

The surrounding paragraphs may have little else in common, so paragraph-level LSH bands cannot find them. Instead, each
sliding window of words is treated as its own paragraph with a single one-row band: its minimum shingle hash. Identical
windows always collide, and adjacent windows usually share a MinHash, so each such *run* of windows is stored as one
row. Colliding runs are verified as a whole when they are identical, and window by window otherwise.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.steps import working_tables, written
from starmart.llm.texts import (
    extend_hash,
    map_blocks,
    sequence_indices,
    sequence_positions,
    run_starts,
    split_words,
    word_hashes,
)
from starmart.operators.joins import lookup_join

_TEXT_KEYS = ["doc_id", "version"]


class _Windows(NamedTuple):
    """Parallel arrays with each window's text row index, start word offset, MinHash and content hash."""

    row: np.ndarray
    start: np.ndarray
    min_hash: np.ndarray
    content: np.ndarray


def find_repeated_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return word ranges covering exactly the windows of ``window_size`` words that also occur under a lower id.

    ``texts`` has ``doc_id``, ``version`` and ``text``. Each output row has ``doc_id``, ``version``, ``start``, ``end``
    and ``source``, the id of the earlier document.
    """
    with working_tables(texts.sparkSession) as store:
        runs = store(_minhash_runs(texts, window_size))
        buckets = (
            runs.groupBy("min_hash")
            .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
            .filter("shared")
        )
        colliding = store(
            _with_sources(store(lookup_join(runs, buckets, "min_hash", "left_semi")))
        )

        originals = colliding.filter("doc_id = source")
        unresolved = (
            originals.groupBy("min_hash")
            .agg((F.min("doc_id") < F.max("doc_id")).alias("mixed"))
            .filter("mixed")
        )
        windows = store(
            _explode_windows(
                texts,
                lookup_join(originals, unresolved, "min_hash", "left_semi"),
                window_size,
            )
        )

        ranges = colliding.drop("min_hash").unionByName(_with_sources(windows))
        return written(ranges.filter("source < doc_id").drop("content"))


def _with_sources(ranges: DataFrame) -> DataFrame:
    sources = ranges.groupBy("content").agg(F.min("doc_id").alias("source"))
    return lookup_join(ranges, sources, "content", "inner")


def _minhash_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per run of consecutive windows with the same MinHash."""

    def build_runs(block: pa.RecordBatch) -> list:
        windows = _hash_windows(block["text"], window_size)
        first_indices = np.flatnonzero(
            run_starts(windows.min_hash) | run_starts(windows.row)
        )
        sizes = np.diff(first_indices, append=len(windows.row))
        starts = windows.start[first_indices]
        content_hashes = np.add.reduceat(windows.content, first_indices)
        keys = block.select(_TEXT_KEYS).take(windows.row[first_indices]).columns
        return [
            *keys,
            starts,
            starts + sizes + window_size - 1,
            content_hashes,
            windows.min_hash[first_indices],
        ]

    return map_blocks(
        texts,
        build_runs,
        "doc_id long, version long, start long, end long, content long, min_hash long",
    )


def _explode_windows(texts: DataFrame, runs: DataFrame, window_size: int) -> DataFrame:
    """Explode the given runs into one row per window."""

    def explode_block(block: pa.RecordBatch) -> list:
        windows = _hash_windows(block["text"], window_size)
        ranges = block["ranges"].flatten()
        rows = pc.list_parent_indices(block["ranges"]).to_numpy()
        starts, ends = (ranges.field(name).to_numpy() for name in ("start", "end"))
        sizes = ends - starts - window_size + 1
        indices = np.repeat(
            np.searchsorted(windows.row, rows) + starts, sizes
        ) + sequence_positions(sizes)
        keys = block.select(_TEXT_KEYS).take(windows.row[indices]).columns
        return [
            *keys,
            windows.start[indices],
            windows.start[indices] + window_size,
            windows.content[indices],
        ]

    ranges_by_text = runs.groupBy(_TEXT_KEYS).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    schema = "doc_id long, version long, start long, end long, content long"
    return map_blocks(texts.join(ranges_by_text, _TEXT_KEYS), explode_block, schema)


def _hash_windows(texts: pa.Array, window_size: int) -> _Windows:
    """Compute the MinHash and content hash of every window.

    The shingle width is the largest power of two within two thirds of a window, to avoid collisions on short phrases
    shared by chance.
    """
    words = split_words(pc.ascii_lower(texts))
    shingles = word_hashes(words.vocabulary)[words.codes]
    width = 1
    while 3 * width <= window_size:
        shingles = extend_hash(shingles[:-width], shingles[width:])
        width = 2 * width

    min_hashes = shingles
    covered = 1
    shingles_per_window = window_size - width + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    window_counts = np.maximum(words.lengths - window_size + 1, 0)
    row = sequence_indices(window_counts)
    start = sequence_positions(window_counts)
    positions = (np.cumsum(words.lengths) - words.lengths)[row] + start
    content_hashes = shingles[positions + window_size - width]
    for offset in range(0, window_size - width, width):
        content_hashes = extend_hash(content_hashes, shingles[positions + offset])
    return _Windows(
        row,
        start,
        min_hashes[positions].view(np.int64),
        extend_hash(content_hashes, np.uint64(0)).view(np.int64),
    )
