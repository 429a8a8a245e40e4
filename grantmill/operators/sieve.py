"""Use a Bloom filter to drop most non-matching rows before a join shuffles them."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from grantmill.sources.scratch import materialize

# This many keys per 64-bit word gives a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4

# The filter is broadcast, so its size is capped. Beyond the cap, words hold more keys until it is too unselective to use.
MOST_WORDS, MOST_KEYS_PER_WORD = 1 << 19, 32


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], n_keys: int
) -> DataFrame:
    """Keep every row whose key is in ``keys_df`` (about ``n_keys`` keys), without shuffling ``rows``.

    A key's hash selects one word and four of its bits. False positives are possible, so an exact join must follow.
    """
    n_words = min(MOST_WORDS, max(1, math.ceil(n_keys / KEYS_PER_WORD)))
    if n_keys > n_words * MOST_KEYS_PER_WORD:
        return rows
    key_hash = xxhash64(*on)
    word_index = shiftrightunsigned(key_hash, 24) % n_words
    bitmask = lit(0).cast("long")
    for offset in range(0, 24, 6):
        bit_index = shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_df = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")
