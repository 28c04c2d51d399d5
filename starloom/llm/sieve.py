"""A size-bounded Bloom filter that keeps rows with no matching join key out of a shuffle join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.settings import BROADCAST_BYTES

# Each key sets three bits of one 64-bit word. At the target load, the false positive rate is under 10%. Beyond the
# maximum load, the rate is too high for the filter to be worth its cost.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 12, 32
_BROADCAST_BYTES_PER_WORD = 48


def split_by_membership(
    df: DataFrame, lookup: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key`` may be in ``lookup`` and rows whose key is definitely absent.

    ``n_keys`` estimates the number of distinct keys in ``lookup``. It only affects the false positive rate.
    """
    n_words = min(
        n_keys // _KEYS_PER_WORD + 1,
        BROADCAST_BYTES.of(df.sparkSession) // _BROADCAST_BYTES_PER_WORD,
    )
    if n_keys >= n_words * _MAX_KEYS_PER_WORD:
        return df, df.limit(0)
    key_hash = f"xxhash64(bigint({key}))"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {n_words})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.where(might_match).drop(*bloom_filter.columns), probed.where(
        ~might_match
    ).drop(*bloom_filter.columns)
