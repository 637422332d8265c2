"""Detect benchmark items in documents by MinHash containment search, using only DataFrame operations.

An item's sketch is its ``k`` smallest shingle hashes. The fraction of them found in a document estimates containment,
regardless of document length. Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016). Each partition's
``k`` exceeds the number of missing shingles allowed for its largest item, so there are no false negatives.

A long verbatim excerpt also leaks an item, even at low containment. Every run of consecutive words of that length is
therefore indexed alongside the sketches, and one hit yields a candidate. Both match types are verified on the text.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.narrowing import apply_bloom_filter
from starmart.llm.steps import written
from starmart.llm.texts import prepare_texts
from starmart.llm.thresholds import exact_ratio
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join

# Sketch hashes beyond the number allowed to be missing, so that one common phrase does not produce a candidate.
_EXTRA_HASHES = 2
# Row limit for broadcasting the index, at about 40 bytes per row. A larger index uses a shuffle join.
_MOST_BROADCAST_HASHES = 1_000_000


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``items`` has ``item_id`` and ``text``. Words are lower-cased runs of letters and digits, so punctuation and line
    breaks between them do not affect matching. An item of fewer than ``width`` words must occur in full; one without
    words or an id never matches. Duplicate rows count once, and the best match is reported for texts that share an id.

    Returns ``doc_id``, ``item_id`` and the exact ``containment``.
    """
    return _find_matches(docs, items, threshold, width, run_length=None)


def find_leaked_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    run_length: int = 13,
) -> DataFrame:
    """Return the matches of ``find_benchmark_items`` plus all pairs that share ``run_length`` consecutive words.

    The schema is the same. For pairs matched only by such a run, the exact ``containment`` is below ``threshold``.
    """
    if run_length < 1:
        raise ValueError("A run must have one word or more")
    return _find_matches(docs, items, threshold, width, run_length)


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    run_length: int = 13,
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching ``item_ids`` and maximum ``containment`` (0 if none)."""
    matches = (
        find_leaked_items(docs, items, threshold, width, run_length)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return lookup_join(prepare_texts(docs).select("doc_id"), matches, "doc_id").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    threshold: float,
    width: int,
    run_length: int | None,
) -> DataFrame:
    ratio = exact_ratio(threshold)
    texts = prepare_texts(docs)
    shingled = written(_shingle_items(items, width, run_length))
    index = written(
        union_all([_build_sketches(shingled, ratio), _run_hashes(shingled)])
    )
    candidates = written(_find_candidates(texts, index))

    items_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_set("item").alias("items")
    )
    candidate_docs = lookup_join(
        apply_bloom_filter(texts, candidates, ["doc_id"]),
        items_by_doc,
        "doc_id",
        "inner",
    )
    pairs = candidate_docs.select(
        "doc_id", "items", _tokenize("text").alias("words")
    ).withColumn("item", F.explode("items"))
    overlap = F.size(F.array_intersect(_shingles(F.col("width")), "shingles")).cast(
        "long"
    )
    return (
        lookup_join(pairs.drop("items"), shingled, "item", "inner")
        .groupBy("doc_id", "item_id", "size")
        .agg(
            F.max(overlap).alias("shared"),
            F.bool_or(F.arrays_overlap(_runs(run_length), "runs")).alias("quoted"),
        )
        .filter(
            F.col("quoted")
            | (F.col("shared") * ratio.denominator >= F.col("size") * ratio.numerator)
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("shared") / F.col("size")).alias("containment"))
    )


def _shingle_items(items: DataFrame, width: int, run_length: int | None) -> DataFrame:
    """Return each distinct item with a surrogate key ``item``, its ``shingles``, their ``width`` and count (``size``).

    ``runs`` is null if the item is shorter than ``run_length`` or ``run_length`` is None.
    """
    tokenized = items.filter("item_id IS NOT NULL").select(
        "item_id", _tokenize("text").alias("words")
    )
    return (
        tokenized.filter(F.array_size("words") > 0)
        .distinct()
        .withColumns(
            {
                "width": F.least(F.size("words"), F.lit(width)),
                "runs": F.array_distinct(_runs(run_length)),
            }
        )
        .select(
            "item_id",
            "width",
            "runs",
            F.array_distinct(_shingles(F.col("width"))).alias("shingles"),
        )
        .withColumns(
            {
                "size": F.size("shingles").cast("long"),
                "item": F.monotonically_increasing_id(),
            }
        )
    )


def _build_sketches(shingled: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per item and ``min_hash``, with the number of hits ``needed`` for a document to be a candidate."""

    def max_missing(size_col: str) -> Column:
        return F.expr(
            f"{size_col} * {ratio.denominator - ratio.numerator} div {ratio.denominator}"
        )

    partitioned = shingled.withColumn(
        "partition_size", F.pow(2, F.ceil(F.log2("size"))).cast("long")
    )
    hashes = F.sort_array(
        F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    )
    sketch = F.slice(
        hashes, 1, (max_missing("partition_size") + _EXTRA_HASHES).cast("int")
    )
    return partitioned.withColumn("sketch", sketch).select(
        "item",
        "width",
        (F.size("sketch") - max_missing("size")).alias("needed"),
        F.explode("sketch").alias("min_hash"),
    )


def _run_hashes(shingled: DataFrame) -> DataFrame:
    """Hash all word runs of each item into a second sketch that requires only one hit."""
    runs = shingled.select("item", F.explode("runs").alias("run")).withColumn(
        "run", F.split("run", " ")
    )
    return runs.selectExpr(
        "item", "size(run) AS width", "1L AS needed", "xxhash64(run) AS min_hash"
    )


def _find_candidates(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return document-item pairs where the document contains enough hashes from one of the item's sketches."""
    width_stats = (
        index.groupBy("width")
        .agg(F.max("min_hash").alias("ceiling"), F.count("*").alias("hashes"))
        .collect()
    )
    if not width_stats:
        return index.select(F.lit(None).cast("long").alias("doc_id"), "item")
    tokenized = texts.select("doc_id", _tokenize("text").alias("words"))
    probes = union_all(
        _hashes_within_ceiling(tokenized, row.width, row.ceiling) for row in width_stats
    )
    if sum(row.hashes for row in width_stats) <= _MOST_BROADCAST_HASHES:
        hits = probes.join(F.broadcast(index), "min_hash")
    else:
        hits = lookup_join(
            apply_bloom_filter(probes, index, ["min_hash"]),
            index.hint("merge"),
            "min_hash",
            "inner",
        )
    hit_counts = hits.groupBy("doc_id", "item", "needed").agg(
        F.count_distinct("min_hash").alias("held")
    )
    return hit_counts.filter("held >= needed").select("doc_id", "item")


def _hashes_within_ceiling(tokenized: DataFrame, width: int, ceiling: int) -> DataFrame:
    """Return the documents' shingle hashes that are small enough to appear in an item's sketch."""
    starts = tokenized.select(
        "doc_id", "words", F.explode_outer(_shingle_starts(F.lit(width))).alias("start")
    )
    shingle_hash = F.xxhash64(
        *(F.get("words", F.col("start") + offset) for offset in range(width))
    )
    return starts.select("doc_id", shingle_hash.alias("min_hash")).filter(
        F.col("min_hash") <= ceiling
    )


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_starts(width: Column) -> Column:
    return F.when(
        F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width)
    )


def _shingles(width: Column) -> Column:
    return F.transform(
        _shingle_starts(width),
        lambda start: F.array_join(F.slice("words", start + 1, width), " "),
    )


def _runs(length: int | None) -> Column:
    return _shingles(F.lit(length).cast("int"))
