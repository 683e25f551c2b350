"""Skew-tolerant joins to a lookup table of unknown size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from keepline.functions.numeric import coalesce_zero
from keepline.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.keepline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
HOT_KEY_SHARE = 0.001
SALTS = 256
MAX_SKETCHES = 16_384


def find_frequent_values(df: DataFrame, column: Column, support: float) -> list:
    """Return up to ``1 / support`` values, including all whose relative frequency exceeds ``support``.

    Uses one scan with a Misra-Gries sketch per partition. No rows are shuffled, and the partition
    count is capped so that a single task can merge the sketches.
    """
    return (
        df.select(column.alias("value"))
        .coalesce(MAX_SKETCHES)
        .freqItems(["value"], support)
        .first()[0]
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = F.lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce_zero(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += coalesce_zero(F.octet_length(F.to_json(field.name)))
    return df.agg(coalesce_zero(F.sum(row_bytes))).first()[0]


class Lookup:
    """A lookup table joined on ``join_keys``, whose size is estimated once to choose a join strategy.

    Tables up to ``spark.keepline.broadcastLimitBytes`` are broadcast. Larger ones use a sort-merge
    join that salts hot keys and replicates only the lookup rows for those keys.
    Size estimation is skipped if the table is a subset (``part_of``) of a broadcastable lookup.
    """

    def __init__(
        self,
        table: DataFrame,
        join_keys: Sequence[str],
        part_of: "Lookup | None" = None,
    ):
        self._table = table
        self._keys = list(join_keys)
        self._whole = part_of

    @cached_property
    def _fits_broadcast(self) -> bool:
        if self._whole and self._whole._fits_broadcast:
            return True
        limit = self._table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return _estimate_size_bytes(self._table) <= int(limit)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` must be ``inner`` or ``left``."""
        if how not in ("inner", "left"):
            raise ValueError(f"a lookup join is inner or left, not {how}")
        if self._fits_broadcast:
            return df.join(F.broadcast(self._table), self._keys, how)

        key_hash = F.xxhash64(*(F.col(key).cast("string") for key in self._keys))
        is_hot_key = key_hash.isin(find_frequent_values(df, key_hash, HOT_KEY_SHARE))
        # Hashing the partition ID also spreads exact duplicates, and salts stay stable across task retries.
        salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(SALTS))
        salted = df.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))
        max_salt = F.when(is_hot_key, SALTS - 1).otherwise(0)
        replicated_lookup = self._table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        return salted.join(
            replicated_lookup.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def join_batch(self, batch_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a streaming micro-batch, which typically matches few rows of a large lookup table.

        A table too large to broadcast is first filtered to the batch's join keys in one scan.
        """
        if self._fits_broadcast:
            return self.join(batch_df, how)
        filtered_lookup = self._table.join(
            batch_df.select(*self._keys).distinct(), self._keys, "left_semi"
        )
        return Lookup(materialize(filtered_lookup), self._keys).join(batch_df, how)
