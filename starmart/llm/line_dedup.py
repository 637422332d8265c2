"""Line deduplication with an exact set-similarity join, using only DataFrame operations.

The join is PPJoin (Xiao et al., 2008). With tokens sorted by ascending frequency, two similar lines must share a
prefix token, have similar lengths, and have enough tokens remaining after the shared one. The bitmap filter
(Sandes et al., 2020) prunes most other pairs. None of the filters produces false negatives.

One earlier match is enough to remove a line, so candidate generation and verification both use semi-joins, which stop
at a line's first match and never emit pairs. Tokens are identified by 64-bit hashes.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.narrowing import apply_bloom_filter
from starmart.llm.steps import Store, working_tables, written
from starmart.llm.texts import prepare_texts
from starmart.llm.thresholds import exact_ratio, is_similar
from starmart.operators.joins import lookup_join

# Lines that share a prefix token are split into chunks, capped at roughly this many lines and tokens.
CHUNK_LINES = 2048
CHUNK_TOKENS = 1 << 21
# Tokens are counted in this many hash slots, so the frequency table has a fixed size of one byte per slot.
_FREQUENCY_SLOTS = 1 << 19
# Adjacent slots share a row, because with one group per slot a task's counters would not fit in the CPU caches.
_SLOTS_PER_ROW = 8
# Spark compiles plain expressions but interprets lambdas, so unroll this many tokens per line into expressions.
_COMPILED_TOKENS = 64
_TOKENS_PER_BLOCK = 8

_LINE_KEYS = ["doc_id", "line_no"]
_OTHER_WHITESPACE = "\t\v\f\r"


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose token set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Tokens are split on ASCII whitespace and compared exactly. Lines are ordered by ``doc_id`` and then by position,
    so duplicates within a document are also removed. An earlier line counts as a match even if it is itself removed.
    Blank lines are always kept. A null text stays null and has no lines. Exact duplicate rows count as one document.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text``.
    """
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0)).cast("long")
    return _with_kept_lines(docs.select("doc_id", "text"), threshold).select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - F.coalesce(F.array_size("kept_lines"), F.lit(0))).alias("n_removed"),
        F.array_join("kept_lines", "\n").alias("text"),
    )


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, keep_blank: bool = True
) -> DataFrame:
    """Deduplicate the lines in ``text`` as ``deduplicate_lines`` does, preserving all columns of ``docs``.

    If ``keep_blank`` is false, rows whose resulting text is null or blank are dropped.
    """
    rows = _with_kept_lines(docs, threshold).filter(
        F.lit(keep_blank) | F.col("kept").isNotNull()
    )
    return rows.select(
        F.col("row").withField("text", F.array_join("kept_lines", "\n")).alias("row")
    ).select("row.*")


def _with_kept_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each input ``row`` as a struct, with its original ``lines`` and deduplicated ``kept_lines``."""
    ratio = exact_ratio(threshold)
    # Hash the text to distinguish rows that share a doc_id.
    texts = prepare_texts(docs).withColumn("version", F.xxhash64("text"))
    with working_tables(docs.sparkSession, dictionaries=False) as store:
        signatures = store(
            _build_line_signatures(texts, store(_build_frequency_table(texts)), ratio)
        )
        duplicates = _find_duplicate_lines(
            store(_candidate_postings(signatures, ratio, store)), texts, ratio, store
        )
        unique_lines = signatures.join(
            duplicates, [*_LINE_KEYS, "version"], "left_anti"
        )
        unique_by_doc = written(
            unique_lines.groupBy("doc_id", "version").agg(
                F.collect_list("line_no").alias("kept")
            )
        )

    rows = docs.filter("doc_id IS NOT NULL").select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )
    blank_line_numbers = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(~_has_tokens(line), line_no))
    )
    line_numbers = F.sort_array(
        F.concat(F.coalesce("kept", F.array()), blank_line_numbers)
    )
    return (
        lookup_join(rows, unique_by_doc, ["doc_id", "version"])
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn(
            "kept_lines",
            F.transform(line_numbers, lambda line_no: F.col("lines")[line_no]),
        )
    )


def _build_frequency_table(texts: DataFrame) -> DataFrame:
    """Build a single-row table with an array of log-scaled token frequencies, one per hash slot.

    The join result does not depend on token order, but ordering by frequency reduces prefix collisions.
    """
    row_ids = texts.sparkSession.range(_FREQUENCY_SLOTS // _SLOTS_PER_ROW)
    counts = _slot_counts(texts).union(
        row_ids.selectExpr("int(id)", *["0L"] * _SLOTS_PER_ROW)
    )
    log_freqs = F.array(
        *(
            F.ceil(2 * F.log2(F.sum(slot) + 1)).cast("tinyint")
            for slot in counts.columns[1:]
        )
    )
    rows = counts.groupBy("row").agg(log_freqs.alias("levels"))
    return rows.selectExpr(
        "flatten(sort_array(collect_list(struct(row, levels))).levels) AS levels"
    )


def _slot_counts(texts: DataFrame) -> DataFrame:
    """Count tokens per hash slot, with one ``row`` per non-empty group of adjacent slots and one column per slot."""
    tokens = _explode_lines(texts).select(
        F.explode(F.split("line", " ")).alias("token")
    )
    slots = tokens.select(_slot(F.xxhash64("token")).cast("int").alias("slot"))
    rows = slots.selectExpr(
        f"int(slot div {_SLOTS_PER_ROW}) AS row",
        f"shiftleft(1L, slot % {_SLOTS_PER_ROW}) AS mark",
    )
    counts = (
        F.expr(f"sum(shiftright(mark, {n}) & 1) AS slot_{n}")
        for n in range(_SLOTS_PER_ROW)
    )
    return rows.groupBy("row").agg(*counts)


def _build_line_signatures(
    texts: DataFrame, frequency_table: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return each distinct line's first occurrence, ``size``, ``prefix`` token ranks and 128-bit parity bitmap."""

    def rank_token(token: Column) -> Column:
        # Spark only sorts an array without boxing if its element type is non-nullable.
        log_freq = F.coalesce(F.col("levels")[_slot(token)].cast("long"), F.lit(0))
        return F.shiftleft(log_freq, 56).bitwiseOR(F.shiftrightunsigned(token, 8))

    # Above a generator, Spark inlines the scalar subquery at its only use, so the table is never copied into rows.
    lines = (
        _explode_lines(texts)
        .withColumn("tokens", _token_hashes(F.col("line")))
        .withColumn("tokens", F.explode(F.array("tokens")))
        .filter("size(tokens) > 0")
        .withColumn("levels", frequency_table.scalar())
    )
    prefix_length = F.expr(
        f"int(size(tokens) * {ratio.denominator - ratio.numerator}L div {ratio.denominator}) + 1"
    )
    prefix = F.slice(F.sort_array(F.transform("tokens", rank_token)), 1, prefix_length)
    signature = F.struct(
        *_LINE_KEYS,
        "version",
        F.size("tokens").cast("long").alias("size"),
        prefix.alias("prefix"),
        _parity_bits("< 0").alias("low_bits"),
        _parity_bits(">= 0").alias("high_bits"),
    )
    signatures = lines.withColumns(
        {"hash": F.xxhash64("tokens"), "check": F.hash("tokens"), "profile": signature}
    )
    return (
        signatures.groupBy("hash", "check")
        .agg(F.min("profile").alias("first"))
        .select("first.*")
    )


def _parity_bits(condition: str) -> Column:
    """Build a 64-bit parity bitmap by flipping one bit for each element of ``tokens`` that satisfies ``condition``."""

    def build_mask(token: str) -> str:
        return f"shiftleft(1L, int({token} & 63))"

    remaining = f"slice(tokens, {_COMPILED_TOKENS + 1}, size(tokens))"
    bits = f"aggregate({remaining}, 0L, (bits, token) -> if(token {condition}, bits ^ {build_mask('token')}, bits))"
    for end in range(_COMPILED_TOKENS, 0, -_TOKENS_PER_BLOCK):
        tokens = (f"get(tokens, {n})" for n in range(end - _TOKENS_PER_BLOCK, end))
        block = " ^ ".join(
            f"if({token} {condition}, {build_mask(token)}, 0L)" for token in tokens
        )
        bits = f"{block} ^ if(size(tokens) > {end}, {bits}, 0L)"
    return F.expr(bits)


def _build_postings(signatures: DataFrame) -> DataFrame:
    """Emit one posting per line, prefix ``rank`` and possible overlap bucket (overlap rounded down to a power of two).

    The overlap with a similar line is at most the number of tokens from the first shared token onward, and at least
    the number from the last prefix token onward. Both lines get the same bucket, so the join key ``token`` combines
    rank and bucket, and lines of very different lengths are never compared.
    """
    exponents = F.expr(
        "sequence(length(bin(size - size(prefix) + 1)) - 1, length(bin(size)) - 1)"
    )
    return (
        signatures.withColumn("power", F.explode(exponents))
        .select("*", F.posexplode("prefix").alias("position", "rank"))
        .filter("size - position >= shiftleft(1L, power)")
        .withColumn("token", F.hash("rank", "power"))
        .drop("prefix", "power", "version")
    )


def _candidate_postings(
    signatures: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Return one row per line and prefix ``token`` for which another line passes the candidate filters.

    Skewed tokens (more than ``CHUNK_LINES`` lines) bypass the filters here and are filtered per chunk later. A rank's
    high bits hold the token's log frequency, which bounds its count, so only high-frequency tokens need to be counted.
    """
    ranked_postings = _build_postings(signatures)
    postings = ranked_postings.drop("rank")
    frequent_postings = ranked_postings.filter(
        F.shiftright("rank", 56) > 2 * math.log2(CHUNK_LINES)
    )
    skewed_tokens = store(
        frequent_postings.groupBy("token").count().filter(F.col("count") > CHUNK_LINES)
    )
    non_skewed = lookup_join(postings, skewed_tokens, "token", "left_anti")

    max_overlap = F.expr("least(one.size - one.position, other.size - other.position)")
    is_candidate = (
        F.expr("one.token = other.token")
        & _may_match(ratio)
        & is_similar(max_overlap, F.expr("one.size + other.size"), ratio)
        & F.expr("one.doc_id <> other.doc_id OR one.line_no <> other.line_no")
    )
    candidates = non_skewed.alias("one").join(
        non_skewed.alias("other").hint("merge"), is_candidate, "left_semi"
    )
    return candidates.unionByName(
        lookup_join(postings, skewed_tokens, "token", "left_semi")
    ).drop("position")


def _find_duplicate_lines(
    postings: DataFrame, texts: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Return the keys of lines that are near-duplicates of an earlier line.

    Each line is first compared within its own chunks. In a large near-duplicate cluster almost all lines match there,
    and only the unmatched ones are replicated to every chunk.
    """
    chunked = store(_chunk_postings(postings))
    candidate_lines = store(
        chunked.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    )
    candidates = chunked.join(store(_token_sets(candidate_lines, texts)), _LINE_KEYS)
    duplicates = store(_with_earlier_match(candidates, candidates, ratio))
    if chunked.filter("chunks > 1").isEmpty():
        return duplicates

    skewed = candidates.filter("chunks > 1")
    all_chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    unmatched = skewed.join(
        duplicates, [*_LINE_KEYS, "version"], "left_anti"
    ).withColumn("chunk", all_chunks)
    return duplicates.union(_with_earlier_match(unmatched, skewed, ratio))


def _chunk_postings(postings: DataFrame) -> DataFrame:
    """Assign each posting a ``chunk`` out of its token's ``chunks``, keeping one token per distinct posting list."""
    token_stats = postings.groupBy("token").agg(
        F.sum(
            F.xxhash64(*_LINE_KEYS, "size", "low_bits", "high_bits").cast("decimal(28)")
        ).alias("lines_hash"),
        F.ceil(
            F.greatest(F.count("*") / CHUNK_LINES, F.sum("size") / CHUNK_TOKENS)
        ).alias("chunks"),
    )
    deduped_tokens = (
        token_stats.groupBy("lines_hash", "chunks")
        .agg(F.min("token").alias("token"))
        .drop("lines_hash")
    )
    chunk = F.pmod(F.xxhash64("token", *_LINE_KEYS), F.col("chunks"))
    return lookup_join(postings, deduped_tokens, "token", "inner").withColumn(
        "chunk", chunk
    )


def _token_sets(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    rows = (
        apply_bloom_filter(texts, candidates, ["doc_id"])
        .join(candidates, "doc_id")
        .dropDuplicates(["doc_id", "version"])
    )
    explode_expr = "inline_outer(transform(wanted, n -> struct(n AS line_no, get(lines, n) AS line)))"
    lines = rows.withColumn("lines", _split_normalized_lines(F.col("text"))).selectExpr(
        "doc_id", "version", explode_expr
    )
    return lines.select(
        *_LINE_KEYS, "version", _token_hashes(F.col("line")).alias("tokens")
    )


def _with_earlier_match(
    lines: DataFrame, others: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the keys of ``lines`` whose exact Jaccard similarity to an earlier line in their chunk meets ``ratio``."""
    overlap = F.expr("bigint(size(array_intersect(one.tokens, other.tokens)))")
    is_match = (
        F.expr("one.token = other.token AND one.chunk = other.chunk")
        & F.expr(
            "other.doc_id < one.doc_id OR other.doc_id = one.doc_id AND other.line_no < one.line_no"
        )
        & _may_match(ratio)
        & is_similar(
            overlap, F.expr("bigint(size(one.tokens) + size(other.tokens))"), ratio
        )
    )
    duplicates = lines.alias("one").join(
        others.alias("other").hint("merge"), is_match, "left_semi"
    )
    return duplicates.select(*_LINE_KEYS, "version")


def _may_match(ratio: Fraction) -> Column:
    """Build the bitmap and length filter predicate. Each differing bit implies a token found in only one line."""
    # Doubles represent these integers exactly and avoid integer overflow checks on every pair.
    total_size = F.expr("double(one.size) + other.size")
    low_diff, high_diff = (
        F.expr(f"bit_count(one.{bits} ^ other.{bits})")
        for bits in ("low_bits", "high_bits")
    )
    max_overlap = (total_size - low_diff - high_diff) * 0.5
    min_size = F.least("one.size", "other.size")
    return is_similar(max_overlap, total_size, ratio) & is_similar(
        min_size, total_size, ratio
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id",
        "version",
        F.posexplode(_split_normalized_lines(F.col("text"))).alias("line_no", "line"),
    )


def _split_normalized_lines(text: Column) -> Column:
    """Split text into lines, replacing other whitespace with spaces so that tokens can be split without a regex."""
    # Searching binary is faster than searching strings.
    has_other_space = reduce(
        or_,
        (
            F.contains(text.cast("binary"), F.lit(char.encode()))
            for char in _OTHER_WHITESPACE
        ),
    )
    return F.split(
        F.when(
            has_other_space, F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
        ).otherwise(text),
        "\n",
    )


def _token_hashes(line: Column) -> Column:
    hashes = F.transform(F.split(line, " "), lambda token: F.xxhash64(token))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def _has_tokens(line: Column) -> Column:
    return F.ltrim(line, F.lit(f" {_OTHER_WHITESPACE}")) != ""


def _slot(token_hash: Column) -> Column:
    return token_hash.bitwiseAND(_FREQUENCY_SLOTS - 1)
