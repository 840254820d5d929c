"""A blocked Bloom filter of bounded size, built and probed with built-in functions only.

Each key sets four bits in one 64-bit word. The words are stored in a broadcast table with one block per row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.llm.columns import unique_column_name

WORDS_PER_BLOCK = 16
# The false positive rate is about 1 in 200 at this load. It rises once the filter reaches its 256 MB size limit.
KEYS_PER_BLOCK = 64
MAX_BLOCKS = 1 << 21


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `keys`, using the column of the same name."""
    hash_col, block_col, words_col = (
        unique_column_name(rows, prefix) for prefix in ("_hash", "_block", "_words")
    )
    n_blocks = min(n_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)

    def extract_bits(shift: int, modulus: int) -> Column:
        return F.pmod(F.shiftright(hash_col, shift), F.lit(modulus)).cast("int")

    def assign_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn(hash_col, F.xxhash64(keys.columns[0])).withColumn(
            block_col, extract_bits(28, n_blocks)
        )

    word_idx = extract_bits(24, WORDS_PER_BLOCK)
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), extract_bits(shift, 64))
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    block_words = F.array(
        *(
            F.bit_or(F.when(word_idx == i, mask).otherwise(0))
            for i in range(WORDS_PER_BLOCK)
        )
    )
    joined = assign_blocks(rows).join(
        F.broadcast(
            assign_blocks(keys).groupBy(block_col).agg(block_words.alias(words_col))
        ),
        block_col,
        "left",
    )
    might_contain = F.col(words_col)[word_idx].bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(condition).drop(hash_col, block_col, words_col)
        for condition in (might_contain, ~might_contain)
    )
