"""A filter of fixed size that tells which hashes may be in a table, built on the cluster.

It spares a join of whole texts with a table that grows with them. It never misses a member. When
it fills up, more non-members pass, so its users must give the same result for any that do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import mix
from quarry.session import stored

#: Bits of the filter, 8 MB.
BITS = 1 << 26


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word and the bit within it that stand for each hash."""
    bit = mix(hashes.view(np.uint64)) & np.uint64(BITS - 1)
    return (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)


def _bits(batches):
    for batch in batches:
        word, bit = _places(batch.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array((np.uint64(1) << bit).view(np.int64))], names=["word", "bits"])


def filter_of(hashes: DataFrame) -> np.ndarray:
    """The filter of the only column (long) of ``hashes``. At most its fixed size reaches the driver."""
    words = np.zeros(BITS // 64, np.uint64)
    found = hashes.mapInArrow(_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return words


def with_may_contain(rows: DataFrame, hashes: DataFrame, key: str, found: str) -> DataFrame:
    """Adds ``found``: whether ``hashes`` may hold the row's ``key``. Both have hashes (long) in that column.

    The rows stay where they are. What reaches them is the filter, as a table of at most its fixed size.
    """
    word, bit = F.shiftright(key, 6).bitwiseAND(F.lit(BITS // 64 - 1)), F.col(key).bitwiseAND(F.lit(63)).cast("int")
    powers = F.array(*(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    words = stored(hashes.groupBy(word.alias("_word")).agg(F.bit_or(F.get(powers, bit)).alias("_bits")), "hash-filter")
    return (rows.join(F.broadcast(words), word == F.col("_word"), "left")
            .withColumn(found, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits"))


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word, bit = _places(hashes)
    return (words[word] >> bit) & np.uint64(1) == 1
