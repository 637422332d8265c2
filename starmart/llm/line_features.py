"""Language-independent numeric features for each line of a text and its adjacent lines."""

from collections.abc import Iterator
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.texts import (
    sequence_indices,
    sequence_positions,
    run_starts,
    split_words,
)

_PROSE_PUNCTUATION = ".,;:'\"()-"
# Each class produces one feature, based on its proportion of the line.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    _PROSE_PUNCTUATION,
    "".join(sorted(set(punctuation) - set(_PROSE_PUNCTUATION))),
)
_SENTENCE_ENDS = tuple('.?!"。')
_SHORT_WORD_LENGTH = 3
_LINE_BATCH_SIZE = 16_384


class LineFeatures(NamedTuple):
    """Flattened features of all non-blank lines. ``text`` is each line's source row and ``number`` its line number."""

    measures: np.ndarray
    characters: np.ndarray
    text: np.ndarray
    number: np.ndarray
    per_text: np.ndarray

    def features(self) -> Iterator[np.ndarray]:
        """Yield batches of feature rows: a bias term plus the features of the current, previous and next lines."""
        n_lines = len(self.text)
        for batch_idx in np.array_split(
            np.arange(n_lines), n_lines // _LINE_BATCH_SIZE + 1
        ):
            window = (
                np.clip(batch_idx + offset, 0, n_lines - 1) for offset in (0, -1, 1)
            )
            clamped_window = (
                np.where(self.text[idx] == self.text[batch_idx], idx, batch_idx)
                for idx in window
            )
            yield np.column_stack(
                [np.ones(len(batch_idx)), *map(self._weighted, clamped_window)]
            )

    def _weighted(self, line_idx: np.ndarray) -> np.ndarray:
        """Return line features plus a length-weighted copy of each ratio, since longer lines are stronger evidence."""
        length = self.measures[line_idx, :1]
        ratios = self.measures[line_idx, 1:]
        return np.column_stack([length - 1, ratios, ratios * length])


def extract_line_features(texts: pa.Array) -> LineFeatures:
    line_lists = pc.split_pattern(texts, "\n")
    all_lines = pc.utf8_trim_whitespace(line_lists.flatten())
    line_counts = pc.list_value_length(line_lists).to_numpy()
    non_blank = pc.binary_length(all_lines).to_numpy() > 0
    lines = all_lines.filter(non_blank)
    text_idx = sequence_indices(line_counts)[non_blank]
    n_chars = pc.utf8_length(lines).to_numpy()
    lines_per_text = np.bincount(text_idx, minlength=len(texts))
    return LineFeatures(
        _compute_features(lines, text_idx),
        n_chars,
        text_idx,
        sequence_positions(line_counts)[non_blank],
        lines_per_text,
    )


def _compute_features(lines: pa.Array, text_idx: np.ndarray) -> np.ndarray:
    """Compute each line's log-scaled word count in [0, 2], followed by ratios and flags in [0, 1]."""
    words = split_words(lines)
    byte_lengths = pc.binary_length(lines).to_numpy()
    line_idx = sequence_indices(words.lengths)
    n_words = np.maximum(words.lengths, 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    bigram_hashes = (
        words.codes.astype(np.int64) * 0x9E3779B1 + np.roll(words.codes, 1)
    ) & 0xFFFFFFFF
    line_codes = text_idx << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse, occurrences = np.unique(
        line_codes, return_inverse=True, return_counts=True
    )

    def average_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx, values, len(lines)) / n_words

    def compute_duplicate_ratio(codes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(line_idx << 32 | codes)
        return (
            np.bincount(
                sorted_keys[~run_starts(sorted_keys)] >> 32, minlength=len(lines)
            )
            / n_words
        )

    return np.stack(
        [
            np.minimum(np.log(n_words), 6) / 3,
            *(
                np.sqrt(counts / byte_lengths)
                for counts in _character_counts(lines, byte_lengths)
            ),
            average_per_line(np.minimum(word_lengths, 20)) / 20,
            average_per_line(word_lengths <= _SHORT_WORD_LENGTH),
            average_per_line(~run_starts(words.codes) & ~run_starts(line_idx)),
            compute_duplicate_ratio(words.codes),
            compute_duplicate_ratio(
                np.where(run_starts(line_idx), 0xFFFFFFFF, bigram_hashes)
            ),
            1 - 1 / occurrences[inverse],
            np.asarray(
                pc.is_in(pc.utf8_slice_codeunits(lines, -1), pa.array(_SENTENCE_ENDS))
            ),
            np.asarray(pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1))),
        ],
        axis=1,
        dtype=np.float32,
    )


def _character_counts(lines: pa.Array, byte_lengths: np.ndarray) -> list[np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    classes = byte_to_class[
        np.frombuffer(lines.buffers()[2] or b"", np.uint8, byte_lengths.sum())
    ]
    offsets_by_class = (
        np.flatnonzero(classes == class_id)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    )
    return [
        np.diff(np.searchsorted(offsets, np.cumsum(byte_lengths)), prepend=0)
        for offsets in offsets_by_class
    ]
