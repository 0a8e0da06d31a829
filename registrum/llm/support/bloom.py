"""A Bloom filter that drops large unmatched rows before a join shuffles them.

All bits for a key fall in one 64-bit word, so Spark builds the filter with a plain ``bit_or`` and
each probe is a single lookup. Only the word index is sent to Python; the rows stay in the JVM.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
)

from registrum.workspace import Stored

# Gives a false positive rate of about 1%.
KEYS_PER_WORD = 4

# Cap the filter at 16 MB. Above MAX_KEYS_PER_WORD it would drop too few rows to be useful.
MAX_WORDS = 1 << 21
MAX_KEYS_PER_WORD = 32

_BITS_PER_KEY, _PLACE_BITS = 3, 6


def bloom_prefilter(df: DataFrame, table: Stored, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` (a 64-bit hash) is in ``table``, plus false positives.

    Must be followed by an exact join. Returns all rows if the table is too large for the filter.
    """
    word_count = min(table.row_count // KEYS_PER_WORD + 1, MAX_WORDS)
    if table.row_count > MAX_KEYS_PER_WORD * word_count:
        return df
    word_index = pmod(shiftrightunsigned(key, _BITS_PER_KEY * _PLACE_BITS), word_count)
    mask = _bit_mask(key)
    nonzero_words = (
        table.frame.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(word_count, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = df.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("long")
    def lookup_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    # Mark the UDF nondeterministic so the optimizer won't copy this filter to the other join side.
    return df.where(
        lookup_words.asNondeterministic()(word_index).bitwiseAND(mask) == mask
    )


def _bit_mask(key: str) -> Column:
    """Build the mask a key sets in its word, using six of the key's low bits per bit position."""
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        position = shiftright(key, i * _PLACE_BITS).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return mask
