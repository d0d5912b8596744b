"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import CHUNK_BYTES
from tabflow.session import checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(rows: DataFrame) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows; with whole documents it makes each worker hold hundreds of
    megabytes. The setting is not restored, because Spark only reads it at execution time.
    """
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES * 15 // 16)


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark clean up upstream shuffle files.

    Otherwise, unused shuffle files remain until the next garbage collection, and a multi-stage job
    would need disk space for all of its stages at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting at creation time, not at execution time.
        return checkpoint(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def settled(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` with :func:`settle` and delete that checkpoint when the context exits."""
    spark = rows.sparkSession
    checkpointed_df = settle(rows)
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies a document even if its id is null or not unique.

    Keys sort by id, nulls last. Rows with the same id and text have the same key.
    """
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def content_hash(value: Column | str) -> list[Column]:
    """Return a 128-bit hash as two columns, making collisions negligible at any corpus size."""
    return [F.xxhash64(F.lit(seed), value).alias(f"hash_{seed}") for seed in (0, 1)]


def attach(rows: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Left join a ``(key, value)`` table, adding its value as column ``name`` (null if unmatched).

    The table grows with the data, so it is never broadcast. If it was checkpointed with
    :func:`settle`, adaptive query execution can split a hot key.
    """
    join_key = unique_column_name(rows, f"{name}_key")
    lookup_df = table.toDF(join_key, name).hint("merge")
    return rows.join(lookup_df, key == F.col(join_key), "left").drop(join_key)


def with_struct_fields(
    rows: DataFrame, struct_expr: Column, fields: Sequence[str]
) -> DataFrame:
    """Compute a struct once per row and add its fields, overwriting columns of the same name."""
    temp_column = unique_column_name(rows, "result")
    struct_df = rows.withColumn(temp_column, struct_expr)
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def collect_ordered_lists(
    rows: DataFrame, key: str, position: str, value: str
) -> DataFrame:
    """Collect each key's values into a list ordered by position. A key spans at most one document.

    Repartitions first, because collecting lists on the map side does not reduce the shuffle size.
    """
    entries_df = rows.select(
        key, F.struct(position, F.col(value).alias("value")).alias("entry")
    )
    ordered_values = F.sort_array(F.collect_list("entry"))["value"].alias(value)
    return entries_df.repartition(key).groupBy(key).agg(ordered_values)
