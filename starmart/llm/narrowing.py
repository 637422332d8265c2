"""Pre-filter a corpus before a join to avoid shuffling unneeded texts, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.operators.bloom import MOST_WORDS, build_bloom_predicate


def apply_bloom_filter(
    rows: DataFrame, build_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep ``rows`` whose ``join_keys`` may be in ``build_df``. Follow with an exact join to remove false positives.

    Uses a blocked Bloom filter (Putze et al., 2007), applied during the scan of ``rows``. The filter is sized by
    counting ``build_df``, which should be materialised. If it is too large for a filter to help, all rows are returned.
    """
    return rows.filter(build_bloom_predicate(rows, build_df, join_keys, MOST_WORDS))
