"""Salted joins for attaching per-key results to rows with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.frames import get_shuffle_partitions

# Maximum number of hot keys to broadcast, each as a hash and a salt count. Any other key is less
# frequent than all of these, so it accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 2**14
ROWS_PER_SALT = 256


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to spread their rows across tasks.

    ``key_counts`` (default: ``table``) provides the row ``count`` for each key. It only affects
    performance, and that column is not returned. Only the hot-key rows of ``table`` are replicated.
    Each salt is a hash of the row's values, so partitioning is deterministic across task retries.
    """
    hot_keys_df = F.broadcast(
        _salts_per_key(table if key_counts is None else key_counts, keys)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("_hash", F.xxhash64(*keys)).join(
            hot_keys_df, "_hash", "left"
        )
        return joined_df.withColumn("_salts", F.coalesce("_salts", F.lit(1)))

    salt = F.when(
        F.col("_salts") > 1, F.pmod(F.xxhash64(*rows.columns), "_salts")
    ).otherwise(0)
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_df = with_salt_count(rows).select(*rows.columns, salt.alias("_salt"))
    replicated_df = with_salt_count(table).select(
        *table.drop("count").columns, exploded_salts.alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _salts_per_key(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of salt buckets for each hot key, identified by its hash."""
    frequent_df = key_counts.filter(F.col("count") > ROWS_PER_SALT)
    hashed_df = frequent_df.select(F.xxhash64(*keys).alias("_hash"), "count")
    num_salts = F.least(
        F.ceil(F.max("count") / ROWS_PER_SALT),
        F.lit(get_shuffle_partitions(key_counts)),
    )
    hot_keys_df = hashed_df.orderBy(F.desc("count"), "_hash").limit(HOT_KEYS)
    return hot_keys_df.groupBy("_hash").agg(num_salts.alias("_salts"))
