"""Build DataFrames from small driver-side results, such as model weights."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a small number of JSON-serialisable rows.

    Unlike ``createDataFrame`` on a list, this starts no Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    parsed = F.from_json(F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
