"""Many-to-one lookups that choose a join strategy based on the lookup table's size."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tabflow.operators.literals import create_literal_df
from tabflow.session import checkpoint

# Map literals are scanned linearly, so only a small one is faster than a hash join.
INLINE_ENTRIES = 24
BROADCAST_BYTES = 64 * 2**20

# Tables with up to this many entries are sized by collecting them, which takes a single job.
_MAX_COLLECTED_ENTRIES = 500
# Collected values are sent back to Spark as JSON, and only these types round-trip unchanged.
_COLLECTABLE_TYPES = {"string", "boolean", "int", "bigint", "double"}
_BYTES_PER_ENTRY = 96
_HOT_KEY_FRACTION = 0.001
_SALT_BUCKETS = 512
# Hot keys cannot be detected up front in a stream, so every key is salted, with fewer buckets.
_STREAM_SALT_BUCKETS = 16


def estimate_lookup_bytes(key: Column) -> Column:
    """Return an aggregate expression estimating the memory size of a hash table on these keys."""
    return F.coalesce(F.sum(F.octet_length(key) + _BYTES_PER_ENTRY), F.lit(0))


@dataclass(frozen=True)
class Lookup:
    """A two-column lookup table with one value per string key, and its estimated size.

    Uses a map literal for up to ``INLINE_ENTRIES`` entries, a broadcast join up to
    ``BROADCAST_BYTES``, and a shuffle join with salted hot keys for anything larger.
    """

    table: DataFrame
    size_bytes: int
    entries: Mapping[str, Any] | None = None

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Build a lookup from a table whose first column is a unique, non-null key."""
        if table.dtypes[1][1] in _COLLECTABLE_TYPES:
            head = table.limit(_MAX_COLLECTED_ENTRIES + 1).collect()
            if len(head) <= _MAX_COLLECTED_ENTRIES:
                return cls.of_fetched(
                    create_literal_df(table.sparkSession, head, table.schema), head
                )
        return cls.of_many(table)

    @classmethod
    def of_fetched(
        cls, table: DataFrame, entries: Sequence[tuple[str, Any]]
    ) -> "Lookup":
        """Like :meth:`of`, for a small table whose primitive ``entries`` are already collected."""
        size_bytes = sum(len(key.encode()) + _BYTES_PER_ENTRY for key, _ in entries)
        return cls(
            table, size_bytes, dict(entries) if len(entries) <= INLINE_ENTRIES else None
        )

    @classmethod
    def of_many(cls, table: DataFrame) -> "Lookup":
        """Like :meth:`of`, for a likely large table. Checkpoints it to avoid recomputation."""
        table = checkpoint(table)
        return cls(table, table.agg(estimate_lookup_bytes(table[0])).first()[0])

    def attach(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add the value for each row's key as column ``name``; null for a null or unmatched key."""
        if self.entries is not None:
            map_type = MapType(StringType(), self.table.schema[1].dataType)
            map_literal = F.from_json(F.lit(json.dumps(self.entries)), map_type)
            return rows.withColumn(name, F.try_element_at(map_literal, key))
        table = self.table.toDF("_key", name)
        if self.size_bytes <= BROADCAST_BYTES:
            return rows.join(F.broadcast(table), key == F.col("_key"), "left").drop(
                "_key"
            )
        return _salted_join(rows, key, table)

    def replace(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace values that exactly match a lookup key, without chaining. Keep all others."""
        replaced = F.coalesce("_replacement", column)
        joined_df = self.attach(rows, F.col(column), "_replacement")
        return joined_df.withColumn(column, replaced).drop("_replacement")


def _build_salt_count_fn(rows: DataFrame, key: Column) -> Callable[[Column], Column]:
    """Return a function that maps a key to its number of salt buckets.

    At most ``1 / _HOT_KEY_FRACTION`` keys are treated as hot.
    """
    if rows.isStreaming:
        return lambda _: F.lit(_STREAM_SALT_BUCKETS)
    hot_keys = (
        rows.select(key.alias("key"))
        .dropna()
        .stat.freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    return lambda value: F.when(
        value.isNull() | value.isin(hot_keys), _SALT_BUCKETS
    ).otherwise(1)


def _salted_join(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Left join that salts null and hot keys to avoid skew, replicating only the hot entries.

    The salt hashes a row's values and its partition ID, so it also distributes duplicate rows
    and is deterministic across task retries.
    """
    salt_count = _build_salt_count_fn(rows, key)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64("*", F.spark_partition_id()), salt_count(key))
    )
    replicated_df = table.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), salt_count(F.col("_key")) - 1))
    )
    join_condition = (key == F.col("_key")) & (F.col("_salt") == F.col("_copy"))
    return salted_df.join(replicated_df.hint("merge"), join_condition, "left").drop(
        "_key", "_salt", "_copy"
    )
