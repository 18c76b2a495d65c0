"""Fixed-size distinct-count sketches that can be stored and merged later."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**14 registers take 16 KB and give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate: build a HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch supports only a few data types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)
