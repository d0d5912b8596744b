"""Helpers for building small test corpora. All text generated here is synthetic."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.llm import frames
from tabflow.session import checkpoint

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key _key row document line place count word words position rare _rare _rare_key _removed "
    "_removed_key _found _result _spans _copies shard data first hash value"
).split()


def make_partitioned_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(partitions)


def add_conflicting_columns(df, *extra_names):
    """Add a column for each internal name and each of ``extra_names``, filled with its own name."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*INTERNAL_COLUMN_NAMES, "odd.name", *extra_names)
        }
    )


def assert_conflicting_columns_preserved(rows):
    assert all(
        row[name] == name
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, "odd.name")
    )


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def prose(seed, num_words, vocabulary=5_000):
    """Generate ``num_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by dropping shuffle outputs and cached RDDs after each checkpoint."""
    spark_env = spark.sparkContext._jsc.sc().env()

    def checkpoint_with_executor_loss(df):
        checkpointed_df = checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return checkpointed_df

    with patch.object(frames, "checkpoint", checkpoint_with_executor_loss):
        yield
