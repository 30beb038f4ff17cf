"""Bloom filter pruning that separates rows with no possible join match before any shuffle.

Join keys are inserted into a blocked Bloom filter (Putze, Sanders and Singler, 2007): a table of 64-bit words where
each key sets a few bits in a single word. Its size is bounded, so it can be broadcast even when the keys cannot.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# These settings give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

# Row limit for the broadcast table. Additional keys saturate the filter until it is no longer worth using.
MAX_WORDS = 1 << 22
MAX_KEYS_PER_WORD = 32


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` may occur in ``keys`` and rows where it definitely does not.

    The column must have the same type on both sides. Null is treated as a regular value. ``keys`` is read several
    times, so it should be materialized.
    """
    key_count = keys.count()
    if key_count > MAX_KEYS_PER_WORD * MAX_WORDS:
        return df, df.limit(0)
    key_hash = xxhash64(column)
    word_idx = pmod(
        shiftright(key_hash, 6 * BITS_PER_KEY),
        lit(min(MAX_WORDS, key_count // KEYS_PER_WORD + 1)),
    )
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_df = broadcast(
        keys.groupBy(word_idx.alias("_place")).agg(bit_or(mask).alias("_word"))
    )
    might_contain = (word_idx == col("_place")) & (
        mask.bitwiseAND(col("_word")) == mask
    )
    return df.join(bloom_df, might_contain, "semi"), df.join(
        bloom_df, might_contain, "anti"
    )
