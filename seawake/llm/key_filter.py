"""Leaving out most rows without a match before a join shuffles them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 16 MB, whatever the number of keys.
BITS = 1 << 27


def set_bits(keys: DataFrame, slot: Column, bits: int = BITS) -> Broadcast:
    """A broadcast table of ``bits`` bits in 64-bit words, with the bit ``slot`` of each row of ``keys`` set."""
    words = (keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("set")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[words.column("at").to_numpy()] = words.column("set").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table)


def is_set(table: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Whether each bit ``slot`` of a table made by ``set_bits`` is set."""
    return (table[slot >> 6] >> (slot & 63)) & 1 == 1


def key_slot(key: str, bits: int = BITS) -> Column:
    """The bit of a table of ``bits`` bits that stands for a ``key``, by its hash."""
    return F.pmod(F.xxhash64(key), F.lit(bits))


def _likely(keys: DataFrame, key: str, bits: int) -> Column:
    """Whether a row's ``key`` may occur in ``keys``: each key sets one of ``bits`` bits by its hash."""
    slot = key_slot(key, bits)
    shared = set_bits(keys, slot, bits)

    @F.arrow_udf("boolean")
    def likely(slot: pa.Array) -> pa.Array:
        return pa.array(is_set(shared.value, slot.to_numpy()))

    return likely(slot)


def only_likely(rows: DataFrame, keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """The rows of ``rows`` whose ``key`` occurs in ``keys``, and some others.

    Others pass by chance, more of them the more keys there are; the join that
    follows drops them.  ``key`` is a long column without nulls.
    """
    return rows.filter(_likely(keys, key, bits))


def without_keys(rows: DataFrame, keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """The rows of ``rows`` whose ``key`` does not occur in ``keys``; only rows that may occur there are shuffled.

    ``rows`` is read twice.  ``key`` is a long column without nulls.
    """
    likely = _likely(keys, key, bits)
    return rows.filter(~likely).unionByName(rows.filter(likely).join(keys.select(key), key, "left_anti").select(*rows.columns))
