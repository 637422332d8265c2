"""Byte-level BPE as a streaming transducer with bounded lookahead (Berglund and van der Merwe, 2023)."""

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# Byte-level pre-tokenizer pattern that splits text into pieces. Merges never cross piece boundaries.
_PRETOKENIZER_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Up to U+0377, all recent Unicode versions classify letters and numbers identically.
_ENGINE_DEPENDENT_CHARS = regex.compile(r"[^\x00-\u0377]")
# Bytes that map to their own code point in the vocabulary. The rest map to code points starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_PIECE_CACHE_SIZE = 400_000
_MAX_CACHED_PIECE_LENGTH = 64


class Vocabulary:
    """The tokens and merges of a byte-level BPE definition in the JSON format of the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        token_to_id = config["model"]["vocab"]
        merges = config["model"]["merges"]
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(remapped_bytes)
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]

        self.added = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        self.spellings = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
        }
        self.spellings |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        self.byte_ids = [
            token_to_id[character]
            for character in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self.ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self.merged = [token_to_id[left + right] for left, right in pairs]
        self.lookahead = self._sufficient_lookahead()
        # A window of this many bytes always contains at least one complete token before the lookahead region.
        self.window = self.lookahead + max(map(len, self.spellings.values())) + 8
        self.spelling_table = pa.array(
            map(self.spellings.get, range(max(self.spellings) + 1)), pa.binary()
        )

    def merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to a short piece, lowest rank first, breaking ties by leftmost position."""
        get_rank = self.ranks.get
        sentinel_rank = len(self.merged)
        tokens = [*map(self.byte_ids.__getitem__, data), None]
        ranks = [*map(get_rank, pairwise(tokens), repeat(sentinel_rank)), sentinel_rank]
        while (min_rank := min(ranks)) < sentinel_rank:
            i = ranks.index(min_rank)
            token = tokens[i] = self.merged[min_rank]
            del tokens[i + 1], ranks[i + 1]
            ranks[i - 1], ranks[i] = get_rank(
                (tokens[i - 1], token), sentinel_rank
            ), get_rank((token, tokens[i + 1]), sentinel_rank)
        return tokens[:-1]

    def advance(self, data: bytes) -> tuple[list[int], bytes]:
        """Tokenize with a sliding window, returning the tokens later input cannot change and the remaining bytes."""
        stable_tokens, start = [], 0
        while len(data) - start > self.window:
            tokens = self.merge(data[start : start + self.window])
            length = self.window
            while self.window - length < self.lookahead:
                length -= len(self.spellings[tokens.pop()])
            stable_tokens += tokens
            start += length
        return stable_tokens, data[start:]

    def finish(self, data: bytes) -> array:
        """Tokenize a complete piece, or the final bytes of a partially processed one."""
        stable_tokens, remaining_bytes = self.advance(data)
        return array("i", stable_tokens + self.merge(remaining_bytes))

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on the number of trailing bytes whose tokenization further input can change.

        A change propagates left only when a merge joins an unchanged token to a changed one, and merges apply in rank
        order. ``max_lookback`` tracks how far back each token can start when it is the leftmost changed token.
        """
        rank_by_token = {token: rank for rank, token in enumerate(self.merged)}
        max_lookback = dict.fromkeys(self.spellings, 0)
        for (left, right), rank in self.ranks.items():
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(
                    "A merge uses a token that a later merge makes, so no lookahead is sure to suffice"
                )
            max_lookback[left] = max(
                max_lookback[left], max_lookback[right] + len(self.spellings[left])
            )
            max_lookback[self.merged[rank]] = max(
                max_lookback[self.merged[rank]], max_lookback[left]
            )
        return max(max_lookback.values())


class Encoder:
    """Streaming BPE encoder. Memory usage depends on the vocabulary and chunk size, not on the stream length."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        added_tokens = sorted(vocabulary.added, key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, added_tokens)) or "(?!)")
        self._longest_added = max(map(len, added_tokens), default=1)
        self._cache = _PieceCache(vocabulary)

    def encode(self, chunks: Iterable[str]) -> Iterator[array]:
        """Yield token ids for the concatenated chunks as soon as no later chunk can change them."""
        pending_text, pending_bytes = "", b""
        for text, is_last, added_ids in self._between_added_tokens(chunks):
            pieces = _pretokenize(pending_text + text)
            # More text can extend the last piece, or join the last two into a contraction.
            exceeds_window = (
                not is_last
                and bool(pieces)
                and len(pieces[-1]) > self._vocabulary.window
            )
            num_buffered = (
                0 if is_last else 1 if exceeds_window else min(2, len(pieces))
            )
            pieces, pending_text = pieces[: len(pieces) - num_buffered], "".join(
                pieces[len(pieces) - num_buffered :]
            )
            if pending_bytes and pieces:
                yield self._vocabulary.finish(pending_bytes + pieces.pop(0).encode())
                pending_bytes = b""
            yield array("i", b"".join(map(self._cache.__getitem__, pieces)))
            if exceeds_window:
                # Buffering the last two characters is enough to detect the end of the piece.
                stable_tokens, pending_bytes = self._vocabulary.advance(
                    pending_bytes + pending_text[:-2].encode()
                )
                pending_text = pending_text[-2:]
                yield array("i", stable_tokens)
            yield array("i", added_ids)

    def _between_added_tokens(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bool, list[int]]]:
        """Split the stream on added tokens, yielding (text, whether it ends a segment, trailing added token ids)."""
        buffer = ""
        for chunk in chunks:
            buffer = yield from self._take_decided(
                buffer, len(buffer) - self._longest_added + 1
            )
            buffer += chunk
        yield from self._take_decided(buffer, len(buffer))
        yield "", True, []

    def _take_decided(
        self, text: str, stable_end: int
    ) -> Iterator[tuple[str, bool, list[int]]]:
        start = 0
        while (match := self._added.search(text, start)) and match.start() < stable_end:
            yield text[start : match.start()], True, [
                self._vocabulary.added[match.group()]
            ]
            start = match.end()
        if start < stable_end:
            yield text[start:stable_end], False, []
        return text[max(start, stable_end) :]


def decode(vocabulary: Vocabulary, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
    """Decode a stream of token ids to text, buffering at most three bytes of an incomplete character.

    Out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for ids in map(np.asarray, chunks):
        token_bytes = vocabulary.spelling_table.take(
            ids[(ids >= 0) & (ids < len(vocabulary.spelling_table))].astype(int)
        )
        yield decoder.decode(token_bytes.buffers()[2].to_pybytes())
    yield decoder.decode(b"", final=True)


class _PieceCache(dict):
    """Cache of packed token ids for short pieces, cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = self._vocabulary.finish(piece.encode()).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def _pretokenize(text: str) -> list[str]:
    """Split text into pieces, deferring to ``tokenizers`` for unassigned code points, where regex engines disagree."""
    if "Cn" in map(unicodedata.category, set(_ENGINE_DEPENDENT_CHARS.findall(text))):
        return [
            piece
            for piece, _ in Split(
                Regex(_PRETOKENIZER_PATTERN.pattern), "isolated"
            ).pre_tokenize_str(text)
        ]
    return _PRETOKENIZER_PATTERN.findall(text, concurrent=False)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, word ends or dropout"
        )
