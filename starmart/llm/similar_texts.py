"""Text clustering using MinHash LSH candidate pairs, exact Jaccard verification and connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bucket_links import find_bucket_links
from starmart.llm.links import with_component_min
from starmart.llm.minhash import Bands, CirculantMinHash, band_buckets
from starmart.llm.narrowing import apply_bloom_filter
from starmart.llm.steps import working_tables, written
from starmart.llm.texts import (
    arrow_schema,
    split_into_blocks,
    list_column,
    map_blocks,
    matrix_column,
    shingle_sets,
)
from starmart.llm.thresholds import exact_ratio
from starmart.operators.joins import lookup_join


def group_similar_texts(
    texts: DataFrame, threshold: float, shingle_size: int, bands: Bands
) -> DataFrame:
    """Group texts linked, directly or transitively, by a shingle Jaccard similarity of at least ``threshold``.

    ``texts`` must have a ``text`` column and key columns, all non-null. Returns each row's keys, ``n_shingles`` and
    ``first``, the minimum key struct in its group. A text without words forms its own group.
    """
    ratio = exact_ratio(threshold)
    keys = [column for column in texts.columns if column != "text"]
    with working_tables(texts.sparkSession) as store:
        sketches = store(_build_sketches(texts, keys, shingle_size, bands))
        nodes = store(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                F.min(F.struct(*keys)).alias("first"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        collisions = store(_find_collisions(nodes))
        candidates = store(
            nodes.join(collisions.select("node").distinct(), "node").select(
                "node", "first.*"
            )
        )
        candidate_sets = store(
            _candidate_shingle_sets(texts, keys, candidates, shingle_size)
        )
        groups = with_component_min(
            nodes.drop("buckets"),
            find_bucket_links(collisions, candidate_sets, ratio, store),
        )
        grouped = lookup_join(sketches, groups, "fingerprint")
        return written(
            grouped.select(
                *keys, "n_shingles", F.coalesce("first", F.struct(*keys)).alias("first")
            )
        )


def _build_sketches(
    texts: DataFrame, keys: list[str], shingle_size: int, bands: Bands
) -> DataFrame:
    """Compute each text's shingle count, shingle set ``fingerprint`` and LSH ``buckets``."""
    schema = f"{texts.select(*keys).schema.toDDL()}, n_shingles long, fingerprint binary, buckets array<long>"
    output_schema = arrow_schema(schema)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(bands.count * bands.rows)
        for block in split_into_blocks(batches):
            sets = shingle_sets(block["text"], shingle_size)
            sizes = list(map(len, sets))
            fingerprints = list(map(xxhash.xxh3_128_digest, sets))
            buckets = matrix_column(band_buckets(minhash.signatures(sets), bands))
            yield pa.record_batch(
                [*block.select(keys).columns, sizes, fingerprints, buckets],
                schema=output_schema,
            )

    return texts.mapInArrow(sketch_batches, schema)


def _find_collisions(nodes: DataFrame) -> DataFrame:
    """Return the ``node`` and ``bucket`` pairs for buckets with multiple ``members``."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup_join(node_buckets, shared_buckets, "bucket", "inner")


def _candidate_shingle_sets(
    texts: DataFrame, keys: list[str], nodes: DataFrame, shingle_size: int
) -> DataFrame:
    """Return each node's full shingle set and its ``size``. Only texts with a bucket collision incur this cost."""

    def shingle_block(block: pa.RecordBatch) -> list:
        sets = shingle_sets(block["text"], shingle_size)
        sizes = list(map(len, sets))
        return [block["node"], sizes, list_column(np.concatenate(sets), sizes)]

    candidates = (
        apply_bloom_filter(texts, nodes, keys)
        .join(nodes, keys)
        .dropDuplicates(keys)
        .select("node", "text")
    )
    return map_blocks(
        candidates, shingle_block, "node long, size long, shingles array<long>"
    )
