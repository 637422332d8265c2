"""A blocked Bloom filter (Putze et al., 2007) of bounded size, implemented with DataFrame operations only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of keys per 64-bit word. The filter is capped at 8 MB.
_KEYS_PER_WORD = 6
MOST_WORDS = 1 << 20
# Above this load, the false positive rate would exceed 50%.
_MAX_KEYS_PER_WORD = 32


def build_bloom_predicate(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    max_words: int = MOST_WORDS,
) -> Column:
    """Return a non-null predicate that is true for every row of ``probe_df`` whose ``keys`` are in ``build_df``.

    False positives are possible. The filter is sized by counting ``build_df``, which should be materialized. If it
    is too large for a filter to help, the predicate is always true.
    """
    key_count = build_df.count()
    if key_count > max_words * _MAX_KEYS_PER_WORD:
        return F.lit(True)
    num_words = min(key_count // _KEYS_PER_WORD + 1, max_words)

    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"int(pmod(shiftright({key_hash}, 18), {num_words}))")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    zero_words = probe_df.sparkSession.range(num_words).selectExpr("int(id)", "0L")
    entries = (
        build_df.select(*keys)
        .to(probe_df.select(*keys).schema.toNullable())
        .select(word_index, bitmask)
        .toDF("word", "bits")
    )
    words = (
        entries.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.select(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    )
    return bitset.scalar()[word_index].bitwiseAND(bitmask) == bitmask
