"""L2-penalised binary logistic regression by iteratively reweighted least squares on Spark.

The training rows are cached once as compact blocks. Each iteration is one Spark job that sums the
loss, gradient and Hessian per partition, and convergence takes about five passes. Multiple models,
such as folds or regularisation strengths, are trained in the same passes. A categorical feature is
stored as one index per row, so its cardinality affects the model size but not the per-row cost.

MLlib's ``LogisticRegression`` is not used because it cannot penalise the intercept, fits one model
at a time, and needs many times more passes on unscaled, collinear features.
"""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.errors import TrainingError
from tabflow.operators import newton
from tabflow.operators.columns import named, quoted
from tabflow.operators.literals import create_literal_df
from tabflow.operators.scoring import INTERCEPT, LogisticModel
from tabflow.session import cached

cloudpickle.register_pickle_by_value(newton)

logger = logging.getLogger(__name__)

# Above this many values per pass, partial sums are aggregated on the cluster before collecting.
COLLECTED_NUMBERS = 500_000

_PARTIAL_SUMS_SCHEMA = pa.schema(
    {
        "problem": pa.int64(),
        "cell": pa.list_(pa.int64()),
        "sums": pa.list_(pa.float64()),
    }
)


class _IterationParams(NamedTuple):
    """A model's inputs for a pass. ``lines`` indexes its variables in a block, categories last."""

    lines: list[int]
    categories: int
    segments: Collection[int] | None
    weights: np.ndarray


@dataclass(frozen=True)
class L2Penalty:
    """L2 regularisation for the objective ``c * sum(log_loss) + 0.5 * sum(weights ** 2)``."""

    c: float = 1.0
    on_intercept: bool = False

    def ridge(self, num_features: int) -> np.ndarray:
        """Return each term's penalty relative to the loss, starting with the intercept."""
        return np.array([float(self.on_intercept), *[1.0] * num_features]) / self.c


@dataclass(frozen=True)
class Fit:
    """A fitted model and its training summary."""

    model: LogisticModel
    rows: int
    positives: int
    feature_means: Mapping[str, float]
    mean_log_loss: float
    objective: float
    iterations: int
    converged: bool

    def to_json(self) -> dict[str, Any]:
        """Serialise the fit to a JSON-compatible dict for a manifest."""
        return asdict(self)

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "Fit":
        """Deserialise a fit from the output of :meth:`to_json`."""
        return cls(**{**data, "model": LogisticModel(**data["model"])})

    def require_converged(self) -> None:
        """Raise :class:`TrainingError` if the fit did not converge."""
        if not self.converged:
            raise TrainingError(
                f"the fit did not converge within {self.iterations} iterations"
            )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``: the intercept and features, excluding dummy variables."""
        terms = [(term, weight, self.rows) for term, weight in self.model.terms.items()]
        return create_literal_df(
            spark, terms, "term string, weight double, training_rows bigint"
        )


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model to fit on all rows, or only those in ``segments``.

    ``categories`` maps each level-index column to its number of dummy variables. Indices from 1
    each have a dummy variable and a weight; the reference level (index 0) and null have neither.
    """

    features: Sequence[str]
    penalty: L2Penalty = L2Penalty()
    segments: Collection[int] | None = None
    start: LogisticModel | None = None
    categories: Mapping[str, int] = field(default_factory=dict)

    def new_search(self) -> newton.NewtonSolver:
        """Create a new solver for this spec, warm-started from ``start`` if it is set."""
        num_dummies = sum(self.categories.values())
        ridge = self.penalty.ridge(len(self.features) + num_dummies)
        if self.start is None:
            return newton.NewtonSolver(ridge)
        initial_weights = [
            self.start.terms[term] for term in (INTERCEPT, *self.features)
        ]
        return newton.NewtonSolver(
            ridge, np.append(initial_weights, np.zeros(num_dummies))
        )

    def model(self, weights: np.ndarray) -> LogisticModel:
        """Build a model from a solver's weight vector."""
        sizes = [1 + len(self.features), *self.categories.values()]
        (intercept, *feature_weights), *dummy_weights = (
            part.tolist() for part in np.split(weights, np.cumsum(sizes))
        )
        category_weights = dict(zip(self.categories, dummy_weights))
        return LogisticModel(
            intercept, dict(zip(self.features, feature_weights)), category_weights
        )


def build_training_array(
    label: str, features: Sequence[str], categories: Mapping[str, int] | None = None
) -> Column:
    """Assemble the label, features and dummy indices into one array for fast transfer to Python."""
    dummy_counts = categories or {}
    dummy_indices = (
        F.when(named(column) > 0, named(column) + offset).otherwise(0)
        for column, offset in zip(
            dummy_counts, accumulate(dummy_counts.values(), initial=0)
        )
    )
    return F.array(
        named(label).cast("double"), *map(quoted, features), *dummy_indices
    ).alias("values")


def _pack_training_blocks(
    rows: DataFrame, values: Column, segment: Column
) -> DataFrame:
    """Pack rows with no missing values into single-segment blocks of at most one Arrow batch."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = batch.column("segment").to_numpy()
            for segment_id in np.unique(segments).tolist():
                block = newton.build_complete_block(
                    batch.column("values").filter(segments == segment_id)
                )
                if block.size:
                    packed = {"segment": segment_id, **newton.pack_block(block)}
                    yield pa.RecordBatch.from_pylist([packed])

    schema = "segment bigint, is_narrow binary, narrow binary, wide binary"
    return rows.select(segment.alias("segment"), values).mapInArrow(
        pack_partition, schema
    )


def _one_pass(
    blocks: DataFrame, partitions: int, trials: Mapping[int, _IterationParams]
) -> dict[int, newton.LikelihoodSums]:
    """Compute each model's likelihood sums at its current weights in a single pass."""
    param_tuples = {index: tuple(params) for index, params in trials.items()}

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, newton.LikelihoodSums] = {}
        for batch in batches:
            for packed in batch.to_pylist():
                segment = packed.pop("segment")
                block = newton.unpack_block(**packed)
                for index, (
                    col_indices,
                    num_categories,
                    segments,
                    weights,
                ) in param_tuples.items():
                    if segments is None or segment in segments:
                        block_sums = newton.compute_likelihood_sums(
                            block[col_indices], weights, num_categories
                        )
                        sums[index] = (
                            newton.merge_sums([sums[index], block_sums])
                            if index in sums
                            else block_sums
                        )
        for index, (dense, cells, by_cell) in sums.items():
            columns = {"cell": [[], *cells.T.tolist()], "sums": [dense, *by_cell.T]}
            yield pa.record_batch(
                {"problem": [index] * len(columns["cell"]), **columns},
                schema=_PARTIAL_SUMS_SCHEMA,
            )

    partial_sums = blocks.mapInArrow(
        sum_partition, from_arrow_schema(_PARTIAL_SUMS_SCHEMA)
    )
    values_per_partition = sum(
        len(params.weights) * len(params.lines) for params in trials.values()
    )
    if partitions * values_per_partition > COLLECTED_NUMBERS:
        partial_sums = (
            partial_sums.select(
                "problem", "cell", F.posexplode("sums").alias("place", "amount")
            )
            .groupBy("problem", "cell", "place")
            .agg(F.sum("amount").alias("amount"))
            .groupBy("problem", "cell")
            .agg(F.sort_array(F.collect_list(F.struct("place", "amount")))["amount"])
        )
    parts_by_model: dict[int, list[tuple[list[int], list[float]]]] = {
        index: [] for index in trials
    }
    for index, cell, sums in partial_sums.collect():
        parts_by_model[index].append((cell, sums))
    return {
        index: _merge_partial_sums(trials[index], parts)
        for index, parts in parts_by_model.items()
    }


def _merge_partial_sums(
    params: _IterationParams, parts: list[tuple[list[int], list[float]]]
) -> newton.LikelihoodSums:
    """Merge a model's per-cell and dense partial sums. An empty cell key marks the dense sums."""
    zero_sums = newton.compute_likelihood_sums(
        np.empty((len(params.lines), 0)), params.weights, params.categories
    )
    return newton.LikelihoodSums(
        sum((np.array(sums) for cell, sums in parts if not cell), zero_sums.dense),
        np.column_stack([zero_sums.cells, *(cell for cell, _ in parts if cell)]),
        np.column_stack([zero_sums.by_cell, *(sums for cell, sums in parts if cell)]),
    )


def run_newton_solvers(
    rows: DataFrame, label: str, specs: Sequence[ModelSpec], segment: str | None = None
) -> list[newton.NewtonSolver]:
    """Run a solver for each spec to completion, sharing one pass over the data per iteration."""
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    categories = specs[0].categories
    if any(spec.categories != categories for spec in specs):
        raise ValueError(
            "problems that share their passes must have the same categories"
        )
    columns = [label, *features, *categories]
    solvers = [spec.new_search() for spec in specs]

    def get_params(index: int) -> _IterationParams:
        col_indices = [
            columns.index(name, 1) for name in (*specs[index].features, *categories)
        ]
        weights = solvers[index].weights
        return _IterationParams(
            [0, *col_indices], len(categories), specs[index].segments, weights
        )

    segment_col = F.lit(0) if segment is None else F.col(segment)
    with cached(
        _pack_training_blocks(
            rows, build_training_array(label, features, categories), segment_col
        )
    ) as blocks:
        num_partitions = blocks.rdd.getNumPartitions()
        while active_params := {
            i: get_params(i) for i, solver in enumerate(solvers) if not solver.finished
        }:
            for index, sums in _one_pass(blocks, num_partitions, active_params).items():
                if not solvers[index].iterations and not np.isfinite(sums.dense).all():
                    raise TrainingError(
                        "a feature is infinite or too large to be squared"
                    )
                solvers[index].advance(sums)
    return solvers


def fit_logistic_models(
    rows: DataFrame, label: str, specs: Sequence[ModelSpec], segment: str | None = None
) -> list[Fit]:
    """Fit multiple models to a 0/1 label. ``segment`` names the integer column the specs filter on.

    Rows with null or NaN in the label or in any spec's features are dropped. Raises
    :class:`TrainingError` unless every model's training data contains both classes.
    """
    fits = []
    for spec, solver in zip(specs, run_newton_solvers(rows, label, specs, segment)):
        if not solver.has_both_classes:
            raise TrainingError(
                f"fitting needs both classes of {label}, but {solver.positives} of the "
                f"{solver.rows} rows without a null feature are positive"
            )
        logger.log(
            logging.INFO if solver.converged else logging.WARNING,
            "fit of %s on %d rows with C=%g %s after %d iterations",
            label,
            solver.rows,
            spec.penalty.c,
            "converged" if solver.converged else "had not converged",
            solver.iterations,
        )
        means = (solver.totals[1:] / solver.rows).tolist()
        fits.append(
            Fit(
                model=spec.model(solver.weights),
                rows=solver.rows,
                positives=solver.positives,
                feature_means=dict(zip(spec.features, means)),
                mean_log_loss=float(solver.loss) / solver.rows,
                objective=solver.objective * spec.penalty.c,
                iterations=solver.iterations,
                converged=solver.converged,
            )
        )
    return fits


def fit_logistic(rows: DataFrame, label: str, problem: ModelSpec) -> Fit:
    """Fit a single model; see :func:`fit_logistic_models`."""
    return fit_logistic_models(rows, label, [problem])[0]
