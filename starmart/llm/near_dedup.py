"""Near-duplicate document detection using circulant MinHash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.minhash import tune_bands
from starmart.llm.similar_texts import group_similar_texts
from starmart.llm.texts import prepare_texts


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    miss_rate: float = 1e-6,
    max_hashes: int = 192,
) -> DataFrame:
    """Cluster documents whose ``shingle_size``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_size`` words forms a single
    shingle. Null or blank texts have no shingles and never match, not even each other. Every candidate pair is
    verified against the full shingle sets. ``miss_rate`` is the LSH false negative rate for a pair exactly at the
    threshold; more similar pairs are missed far less often.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``
    (whether ``doc_id`` equals ``component_id``).
    """
    texts = prepare_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    )
    groups = group_similar_texts(
        texts, threshold, shingle_size, tune_bands(threshold, miss_rate, max_hashes)
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "first.doc_id = doc_id AS kept",
    )
