"""Cross-document deduplication of long passages using paragraph-level MinHash LSH."""

import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.embedded_passages import find_repeated_windows
from starmart.llm.minhash import tune_bands
from starmart.llm.similar_texts import group_similar_texts
from starmart.llm.texts import map_blocks, sequence_indices, split_words, prepare_texts

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_RESULT_SCHEMA = "doc_id long, removed_words long, spans array<struct<start: int, end: int>>, text string"


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_size: int = 5,
    miss_rate: float = 1e-4,
    max_hashes: int = 128,
) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages`` from each document.

    Returns ``doc_id``, the ``removed_words`` count, the removed ``spans`` (code point offsets in the original text,
    end exclusive) and the remaining ``text``. Whitespace around a span is preserved. Null text becomes an empty string.
    """
    texts = _versioned_texts(docs)
    duplicates = find_repeated_passages(
        docs, min_words, threshold, shingle_size, miss_rate, max_hashes
    )
    ranges = duplicates.groupBy("doc_id", "version").agg(
        F.collect_set(F.array("start", "end")).alias("ranges")
    )

    def remove_passages(block: pa.RecordBatch) -> list:
        rows = zip(block["text"].to_pylist(), block["ranges"].to_pylist())
        return [
            block["doc_id"],
            *zip(
                *(
                    _remove_word_ranges(text, ranges) if ranges else (0, [], text)
                    for text, ranges in rows
                )
            ),
        ]

    return map_blocks(
        texts.join(ranges, ["doc_id", "version"], "left"),
        remove_passages,
        _RESULT_SCHEMA,
    )


def find_repeated_passages(
    docs: DataFrame,
    min_words: int,
    threshold: float,
    shingle_size: int,
    miss_rate: float,
    max_hashes: int,
) -> DataFrame:
    """Find word ranges (``start`` to ``end``) that duplicate a passage from the earlier document ``source``.

    Paragraphs are lines of at least ``min_words`` words. Those whose ``shingle_size``-word shingles have an exact
    Jaccard similarity of at least ``threshold`` are clustered, and only the document with the lowest id in a cluster
    keeps its copies. ``miss_rate`` is the LSH false negative rate for a pair exactly at the threshold. Any sequence of
    ``min_words`` words that appears verbatim in an earlier document is also reported, regardless of paragraph
    boundaries. Ranges may overlap.

    Text is split on ASCII whitespace, with A-Z lowercased. Duplicates within one ``doc_id``, including duplicate rows,
    are ignored. ``version`` is a hash of the text that distinguishes rows sharing a ``doc_id``.
    """
    texts = _versioned_texts(docs)
    bands = tune_bands(threshold, miss_rate, max_hashes)
    clustered = group_similar_texts(
        _extract_paragraphs(texts, min_words), threshold, shingle_size, bands
    )
    similar = clustered.select(
        "doc_id", "version", "start", "end", F.col("first.doc_id").alias("source")
    )
    return similar.filter("source < doc_id").unionByName(
        find_repeated_windows(texts, min_words)
    )


def _versioned_texts(docs: DataFrame) -> DataFrame:
    return prepare_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    )


def _extract_paragraphs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the lines of at least ``min_words`` words, with their word offsets in the document."""

    def split_paragraphs(block: pa.RecordBatch) -> list:
        lines = pc.split_pattern(block["text"], "\n")
        rows = sequence_indices(pc.list_value_length(lines).to_numpy())
        lengths = split_words(lines.flatten()).lengths
        word_offsets = lengths.cumsum() - lengths
        starts = word_offsets - word_offsets[lines.offsets.to_numpy()[rows]]
        is_paragraph = lengths >= min_words
        keys = block.select(["doc_id", "version"]).take(rows[is_paragraph]).columns
        return [
            *keys,
            starts[is_paragraph],
            (starts + lengths)[is_paragraph],
            lines.flatten().filter(is_paragraph),
        ]

    return map_blocks(
        texts,
        split_paragraphs,
        "doc_id long, version long, start long, end long, text string",
    )


def _remove_word_ranges(
    text: str, word_ranges: list[list[int]]
) -> tuple[int, list[tuple[int, int]], str]:
    word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    merged = _merge_ranges(word_ranges)
    spans = [(word_spans[start][0], word_spans[end - 1][1]) for start, end in merged]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    remaining = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return sum(end - start for start, end in merged), spans, remaining


def _merge_ranges(ranges: Iterable[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
