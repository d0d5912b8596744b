"""Deterministic train/test splits and cross-validation folds.

Each row gets a 64-bit hash of the seed and its integer ID; distinct IDs never collide. A class's
test rows are those with the lowest hashes. Instead of sorting each class, a few histogram passes
find the hash threshold that fills its quota. Assigning a row is then a comparison with a
constant: no rows are shuffled, and the result is independent of row order and partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.errors import InputError

DEFAULT_SEED = 42
TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = "train", "test"

# Each pass resolves this many bits of a threshold, so a trillion rows need about four passes.
BITS_PER_PASS = 12

Histogram = dict[int, list[tuple[int, int]]]


class _ThresholdSearch(NamedTuple):
    """Search state for the threshold of a class's quota at index ``quota``.

    The threshold is the class's ``place``-th smallest hash at or above ``lowest``.
    """

    label: int
    quota: int
    lowest: int
    place: int


def _draw(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("bigint"))


def is_train() -> Column:
    """Return a predicate that is true for rows in the training set."""
    return F.col("side") == TRAIN


def allocate_class_quotas(
    sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate ``ceil(fraction * total_rows)`` rows across classes in proportion to their sizes.

    Uses the largest remainder method, breaking ties in favour of the smaller label.
    """
    total_rows = sum(sizes.values())
    total_quota = math.ceil(total_rows * fraction)
    quotas = {label: total_quota * size // total_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(total_quota * sizes[label] % total_rows), label)
    )
    for label in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _build_histogram(hashes_df: DataFrame, shift: int) -> Histogram:
    """Count rows per label and hash prefix, with each label's buckets in ascending order."""
    counts = hashes_df.groupBy("label", F.shiftright("_draw", shift)).count().collect()
    histogram: Histogram = defaultdict(list)
    for label, bucket, count in sorted(counts):
        histogram[label].append((bucket, count))
    return histogram


def _find_bucket(
    buckets: list[tuple[int, int]], first: int, place: int
) -> tuple[int, int, int]:
    """Locate the ``place``-th row, counting from bucket ``first``.

    Returns its bucket, its rank within that bucket, and the bucket's size.
    """
    for bucket, count in buckets:
        if bucket >= first:
            if place <= count:
                return bucket, place, count
            place -= count
    raise InputError("the rows changed while they were being split")


def _find_quota_thresholds(
    hashes_df: DataFrame, quota_fn: Callable[[dict[int, int]], dict[int, list[int]]]
) -> dict[int, list[int | None]]:
    """Find the inclusive upper hash bound for each class and quota; None for a quota of 0."""
    shift = 64 - BITS_PER_PASS
    histogram = _build_histogram(hashes_df, shift)
    quotas = quota_fn(
        {label: sum(n for _, n in buckets) for label, buckets in histogram.items()}
    )
    thresholds = {
        label: [None] * len(label_quotas) for label, label_quotas in quotas.items()
    }
    searches = [
        _ThresholdSearch(label, index, -(2**63), quota)
        for label, label_quotas in quotas.items()
        for index, quota in enumerate(label_quotas)
        if quota
    ]
    while True:
        unresolved = []
        for label, index, lower_bound, rank in searches:
            bucket, rank, size = _find_bucket(
                histogram[label], lower_bound >> shift, rank
            )
            if rank == size:
                thresholds[label][index] = ((bucket + 1) << shift) - 1
            else:
                unresolved.append(_ThresholdSearch(label, index, bucket << shift, rank))
        if not unresolved:
            return thresholds
        if shift == 0:
            raise InputError("an exact split needs unique ids")
        unresolved_buckets = [search.lowest >> shift for search in unresolved]
        candidates_df = hashes_df.filter(
            F.shiftright("_draw", shift).isin(unresolved_buckets)
        )
        searches, shift = unresolved, max(shift - BITS_PER_PASS, 0)
        histogram = _build_histogram(candidates_df, shift)


def _assign_stratified_parts(
    rows: DataFrame,
    key: str,
    label: str,
    seed: int,
    quota_fn: Callable[[dict[int, int]], dict[int, list[int]]],
) -> DataFrame:
    """Add ``_part``: the number of its class's cumulative quota thresholds a row's hash exceeds."""
    hashed_rows_df = rows.withColumn("_draw", _draw(key, seed))
    hashes_df = hashed_rows_df.select(F.col(label).alias("label"), "_draw")
    part = F.lit(0)
    for label_value, thresholds in _find_quota_thresholds(hashes_df, quota_fn).items():
        exceeded = (
            1 if threshold is None else (F.col("_draw") > threshold).cast("int")
            for threshold in thresholds
        )
        part = F.when(F.col(label) == label_value, sum(exceeded)).otherwise(part)
    return hashed_rows_df.withColumn("_part", part).drop("_draw")


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str,
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Add ``side`` (train or test), with the exact test counts from :func:`allocate_class_quotas`.

    Labels must be non-null.
    """

    def get_test_quotas(sizes: dict[int, int]) -> dict[int, list[int]]:
        return {
            label_value: [quota]
            for label_value, quota in allocate_class_quotas(
                sizes, test_fraction
            ).items()
        }

    side = F.when(F.col("_part") == 0, TEST).otherwise(TRAIN)
    return (
        _assign_stratified_parts(rows, key, label, seed, get_test_quotas)
        .withColumn("side", side)
        .drop("_part")
    )


def stratified_folds(
    rows: DataFrame, key: str, label: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 1 to ``num_folds``. Within a class, fold sizes differ by at most one."""

    def get_fold_boundaries(sizes: dict[int, int]) -> dict[int, list[int]]:
        return {
            label_value: [size * k // num_folds for k in range(1, num_folds)]
            for label_value, size in sizes.items()
        }

    assigned_df = _assign_stratified_parts(rows, key, label, seed, get_fold_boundaries)
    return assigned_df.withColumn("fold", F.col("_part") + 1).drop("_part")


def stable_split(
    rows: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Add ``side`` by hashing each row's ID. Sizes are approximate, but assignments never change."""
    is_test = (
        F.pmod(_draw(key, seed), F.lit(test_fraction.denominator))
        < test_fraction.numerator
    )
    return rows.withColumn("side", F.when(is_test, TEST).otherwise(TRAIN))
