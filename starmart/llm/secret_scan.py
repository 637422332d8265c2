"""Credential detection in text using known patterns and randomness tests.

Random tokens have uniformly distributed p-values, while those of words and identifiers concentrate near 0. The
number of high p-values therefore estimates how many random tokens the corpus contains (Storey, 2002), which gives
the false discovery rate at any lower threshold. The tests have less power on short tokens, so a separate threshold
is selected for each stratum (encoding and length bucket).
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.randomness import infer_encoding, randomness_p_value
from starmart.llm.steps import written
from starmart.llm.texts import map_blocks, prepare_texts

# Known credential formats: a regex whose last group captures the secret, and the secret's minimum length.
_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RANDOM_KIND = "random"

# Candidate thresholds. A token with a p-value at or above the last one is classified as random in any corpus.
_P_VALUE_THRESHOLDS = (0.0001, 0.0003, 0.001, 0.003, 0.01, 0.02, 0.05, 0.1)

_SCAN_SCHEMA = (
    "doc_id long, shaped array<struct<start: int, rank: int, end: int, kind: string>>, "
    "tokens array<struct<start: int, end: int, stratum: string, p_value: double, token_hash: long, covered: boolean>>"
)


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` of its secrets, as structs of ``kind``, ``start`` and ``end``.

    Offsets are in code points, end exclusive. A span covers only the secret, such as the value of an assignment; with
    ``whole_matches`` it starts at the assignment's keyword. Spans are sorted by start, then by kind in
    ``SECRET_PATTERNS`` order, and spans of different kinds may overlap. Tokens of at least ``min_length`` characters
    that pass the randomness tests are reported as ``random`` unless a pattern match covers them. Null or empty texts
    have no spans. Tokens are deduplicated before thresholds are selected, so duplicate rows do not affect detection.
    """
    if min_length < 8:
        raise ValueError("Tokens of fewer than 8 characters are too short to test")
    token_pattern = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}")

    def scan_block(block: pa.RecordBatch) -> list:
        texts = block["text"].to_pylist()
        pattern_spans = [
            list(_find_pattern_spans(text, whole_matches)) for text in texts
        ]
        tokens = [
            list(_score_token_randomness(token_pattern.finditer(text), spans))
            for text, spans in zip(texts, pattern_spans)
        ]
        return [block["doc_id"], pattern_spans, tokens]

    scanned = written(map_blocks(prepare_texts(docs), scan_block, _SCAN_SCHEMA))
    thresholds = _select_thresholds(
        scanned.select(F.inline("tokens")), false_discovery_rate
    )

    def is_random_secret(token: Column) -> Column:
        return (
            token.p_value >= F.try_element_at(thresholds, token.stratum)
        ) & ~token.covered

    def to_span(token: Column) -> Column:
        fields = {
            "start": token.start,
            "rank": F.lit(len(SECRET_PATTERNS)),
            "end": token.end,
            "kind": F.lit(RANDOM_KIND),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    ordered = F.sort_array(
        F.concat("shaped", F.transform(F.filter("tokens", is_random_secret), to_span))
    )
    spans = F.transform(
        ordered,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))


def _find_pattern_spans(text: str, whole_matches: bool) -> Iterator[tuple]:
    for rank, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items()):
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield match.start() if whole_matches else start, rank, end, kind


def _score_token_randomness(
    matches: Iterable[re.Match], pattern_spans: list[tuple]
) -> Iterator[tuple]:
    spans = deque(sorted((start, end) for start, _, end, _ in pattern_spans))
    covered_end = 0
    for match in matches:
        while spans and spans[0][0] <= match.start():
            covered_end = max(covered_end, spans.popleft()[1])
        token = match.group()
        if encoding := infer_encoding(token):
            # Length buckets are logarithmic, with two per doubling of the length.
            stratum = f"{encoding}/{(len(token) ** 2).bit_length()}"
            token_hash = xxhash.xxh3_64_intdigest(token.encode()) >> 1
            yield *match.span(), stratum, randomness_p_value(
                token, encoding
            ), token_hash, match.end() <= covered_end


def _select_thresholds(tokens: DataFrame, false_discovery_rate: float) -> Column:
    """Build a map from each stratum to its lowest acceptable threshold. At most a few hundred rows are collected."""
    distinct = tokens.select("token_hash", "stratum", "p_value").distinct()
    passing = distinct.withColumn(
        "cut_off", F.explode(F.lit(list(_P_VALUE_THRESHOLDS)))
    ).filter("p_value >= cut_off")
    counts = passing.groupBy("stratum", "cut_off").count()
    high_p_count = F.when(F.col("cut_off") == _P_VALUE_THRESHOLDS[-1], F.col("count"))
    estimated_random_count = F.max(high_p_count).over(Window.partitionBy("stratum")) / (
        1 - _P_VALUE_THRESHOLDS[-1]
    )
    with_fdr = counts.withColumn(
        "false_share",
        1 - estimated_random_count * (1 - F.col("cut_off")) / F.col("count"),
    )
    acceptable = with_fdr.filter(
        (F.col("false_share") <= false_discovery_rate) | high_p_count.isNotNull()
    )
    thresholds = acceptable.groupBy("stratum").agg(F.min("cut_off")).collect()
    return F.create_map(*(F.lit(value) for row in thresholds for value in row)).cast(
        "map<string, double>"
    )
