"""Per-group logistic regression for any number of groups of any size."""

from collections.abc import Sequence
from copy import deepcopy
from dataclasses import replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.operators import newton
from tabflow.operators.literals import create_literal_df
from tabflow.operators.logistic import (
    ModelSpec,
    run_newton_solvers,
    build_training_array,
)
from tabflow.operators.lookup import Lookup

# Groups with up to this many rows are fitted in a single task; larger ones use a distributed fit.
ROWS_PER_TASK = 50_000

_LARGE_GROUP_BATCH_SIZE = 256

_RESULT_SCHEMA = (
    "group string, rows bigint, positives bigint, weights array<double>, objective double, "
    "objective_at_start double, converged boolean"
)


def fit_per_group(
    rows: DataFrame, group_col: str, label: str, problem: ModelSpec
) -> DataFrame:
    """Fit ``problem`` for each non-null group that contains both classes.

    ``group_col`` must be a string column. ``weights`` holds the intercept followed by the feature
    weights. ``objective_at_start`` is the group's objective under ``problem.start``, a baseline
    for measuring the improvement from the per-group model.
    """
    training = rows.select(F.col(group_col).alias("group"), label, *problem.features)
    training = training.dropna(subset=["group"])
    group_sizes = training.groupBy("group").count()
    large_groups = Lookup.of(group_sizes.filter(F.col("count") > ROWS_PER_TASK))
    small_group_rows = large_groups.attach(training, F.col("group"), "large").filter(
        "large IS NULL"
    )
    fitted = _fit_small_groups(small_group_rows, label, problem)

    names = (row.group for row in large_groups.table.toLocalIterator())
    while batch := list(islice(names, _LARGE_GROUP_BATCH_SIZE)):
        fitted = fitted.union(_fit_large_groups(training, batch, label, problem))
    scaled = {
        name: F.col(name) * problem.penalty.c
        for name in ("objective", "objective_at_start")
    }
    with_both_classes = fitted.filter("positives BETWEEN 1 AND rows - 1")
    return with_both_classes.withColumns(scaled).withColumnRenamed("group", group_col)


def _fit_small_groups(training: DataFrame, label: str, problem: ModelSpec) -> DataFrame:
    initial_solver = problem.new_search()
    columns = StructType.fromDDL(_RESULT_SCHEMA).names

    def fit_group(group_table: pa.Table) -> pa.Table:
        block = newton.build_complete_block(
            group_table.column("values").combine_chunks()
        )
        solver = deepcopy(initial_solver)
        while not solver.finished:
            solver.advance(newton.compute_likelihood_sums(block, solver.weights))
        result = (group_table.column("group")[0].as_py(), *solver.outcome())
        return pa.Table.from_pylist([dict(zip(columns, result))])

    assembled = training.select("group", build_training_array(label, problem.features))
    return assembled.groupBy("group").applyInArrow(fit_group, _RESULT_SCHEMA)


def _fit_large_groups(
    training: DataFrame, names: Sequence[str], label: str, problem: ModelSpec
) -> DataFrame:
    indexed = training.withColumn(
        "number", F.array_position(F.lit(list(names)), F.col("group"))
    )
    specs = [
        replace(problem, segments=[segment_id])
        for segment_id in range(1, len(names) + 1)
    ]
    solvers = run_newton_solvers(
        indexed.filter(F.col("group").isin(*names)), label, specs, "number"
    )
    results = [(name, *solver.outcome()) for name, solver in zip(names, solvers)]
    return create_literal_df(training.sparkSession, results, _RESULT_SCHEMA)
