"""Salted joins that add group-level values to every row when group sizes are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillscope.operators.joins import join_null_safe

# Salt buckets per group, one per bit of a bitmask. Adaptive query execution splits any that are still too large.
N_SALTS = 64

_SALT, _SALTS = "_salt", "_salts"


class SaltedGroups:
    """Grouped rows that are summarised with partial aggregation and joined on their keys plus a salt.

    Each summary row records which salts its group uses and is replicated only for those. Small groups therefore cost
    no more than in a plain join, and hot keys need not be known in advance. Null is treated as a regular key.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], hash_cols: Sequence[str]
    ) -> None:
        """Salt by ``hash_cols``, which should vary within a group. ``df`` is read twice, so it should be cheap."""
        self._keys = list(keys)
        self._rows = df.withColumn(
            _SALT, pmod(xxhash64(*hash_cols), N_SALTS).cast("int")
        )

    def summarise(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate to one row per group. The result may be filtered or extended before ``join``."""
        salt_bit = call_function("shiftleft", lit(1).cast("bigint"), col(_SALT))
        return self._rows.groupBy(*self._keys).agg(
            bit_or(salt_bit).alias(_SALTS), *agg_exprs
        )

    def join(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's row in ``summary``."""
        used_salts = F.filter(
            sequence(lit(0), lit(N_SALTS - 1)), lambda salt: getbit(_SALTS, salt) == 1
        )
        replicated = summary.withColumn(_SALT, explode(used_salts)).drop(_SALTS)
        return join_null_safe(self._rows, replicated, [*self._keys, _SALT], how).drop(
            _SALT
        )

    def with_values(self, *agg_exprs: Column) -> DataFrame:
        """Add ``agg_exprs``, computed over the whole group, to every row."""
        return self.join(self.summarise(*agg_exprs))

    def look_up(self, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join the rows to ``lookup``, which must have at most one row per key."""
        return self.join(join_null_safe(self.summarise(), lookup, self._keys), how)
