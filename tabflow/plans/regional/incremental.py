"""Incremental loads that update stored tables without reprocessing earlier batches.

Each table has three functions: one applies a single :class:`Batch`, one loads all feed rows
received since the last committed batch, and one reads the result.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.dates import month_label, quarter_number
from tabflow.plans.regional.feeds import (
    CASES,
    TESTING,
    VACCINATION,
    Feed,
    FeedReader,
    fill_missing_counters,
)
from tabflow.plans.regional.reports import METRICS, select_feed_metrics, report_rank
from tabflow.plans.regional.trends import STATE_DAY_KEY
from tabflow.session import checkpoint
from tabflow.sources.batches import DEFAULT_BATCH_COUNT, Batch, get_pending_batches
from tabflow.sources.stored_tables import AppendOnlyTable, UpsertTable, StoredTable

LATE_AFTER_DAYS = 2

_CORRECTABLE_COUNTERS = ("total_samples", "positive_samples")


def _get_pending_feed_batches(
    table: StoredTable, feeds: FeedReader, feed: Feed, batch_count: int
) -> list[Batch]:
    return get_pending_batches(
        table, feed.name, feeds.raw(feed), partial(feeds.clean, feed), batch_count
    )


def append_cases(table: AppendOnlyTable, batch: Batch) -> None:
    """Append a batch of case reports to the cleaned case table."""
    table.append(batch.name, fill_missing_counters(batch.rows, CASES), batch.notes)


def load_cases(
    table: AppendOnlyTable, feeds: FeedReader, batches: int = DEFAULT_BATCH_COUNT
) -> None:
    """Append the case reports that have not been loaded yet."""
    for batch in _get_pending_feed_batches(table, feeds, CASES, batches):
        append_cases(table, batch)


def compute_monthly_control_totals(table: AppendOnlyTable) -> DataFrame:
    """Compute counts and sums per report month to detect missing or duplicate case reports."""
    delay_days = F.datediff(F.col("received_at").cast("date"), "report_date")
    return (
        table.read()
        .groupBy(month_label(F.col("report_date")).alias("report_month"))
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("state_name").alias("states"),
            F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_reports"),
            F.sum("confirmed").alias("confirmed_sum"),
        )
    )


def _aggregate_latest_versions(df: DataFrame) -> DataFrame:
    agg_exprs = [F.max(name).alias(name) for name in _CORRECTABLE_COUNTERS]
    return df.groupBy(*STATE_DAY_KEY).agg(
        *agg_exprs, F.sum("versions").alias("versions")
    )


def merge_testing_corrections(table: UpsertTable, batch: Batch) -> None:
    """Upsert testing reports by state and day, rewriting only the affected quarters.

    Each counter is stored with its arrival time. The most recently received value takes
    precedence, even if it is lower, and a null never overwrites an existing value.
    """

    def attach_arrival_order(name: str) -> Column:
        versioned_value = F.struct("received_at", "row_id", F.col(name).alias("value"))
        return F.when(F.col(name).isNotNull(), versioned_value).alias(name)

    versions_df = batch.rows.dropna(subset=["state_name"]).select(
        *STATE_DAY_KEY,
        *map(attach_arrival_order, _CORRECTABLE_COUNTERS),
        F.lit(1).alias("versions"),
    )
    table.merge(
        batch.name,
        checkpoint(_aggregate_latest_versions(versions_df)),
        lambda target_df, source_df: _aggregate_latest_versions(
            target_df.unionByName(source_df)
        ),
        slice_by=quarter_number(F.col("report_date")),
        notes=batch.notes,
    )


def load_testing(
    table: UpsertTable, feeds: FeedReader, batches: int = DEFAULT_BATCH_COUNT
) -> None:
    """Upsert the testing reports that have not been loaded yet."""
    for batch in _get_pending_feed_batches(table, feeds, TESTING, batches):
        merge_testing_corrections(table, batch)


def current_testing(table: UpsertTable) -> DataFrame:
    """Return the current counters and the number of merged reports per state and day."""
    return table.read().withColumns(
        {name: F.col(f"{name}.value") for name in _CORRECTABLE_COUNTERS}
    )


def _aggregate_latest_metrics(df: DataFrame) -> DataFrame:
    agg_exprs = []
    for metric in METRICS:
        date_column = f"{metric}_date"
        rank_column = f"{metric}_rank"
        agg_exprs.append(F.max_by(metric, rank_column).alias(metric))
        agg_exprs += [
            F.max(date_column).alias(date_column),
            F.max(rank_column).alias(rank_column),
        ]
    return df.groupBy("state_name").agg(*agg_exprs)


def merge_latest_metrics(table: UpsertTable, batch: Batch) -> None:
    """Upsert a batch of ``reports.union_feed_metrics`` rows into the per-state summary.

    Each metric is stored with its report's recency rank, so batches may arrive out of order
    or overlap.
    """
    provenance_columns = {}
    for metric in METRICS:
        has_value = F.col(metric).isNotNull()
        provenance_columns[f"{metric}_date"] = F.when(has_value, F.col("report_date"))
        provenance_columns[f"{metric}_rank"] = F.when(has_value, F.col("rank"))
    ranked_df = batch.rows.dropna(subset=["state_name"]).withColumn(
        "rank", report_rank()
    )
    updates_df = _aggregate_latest_metrics(ranked_df.withColumns(provenance_columns))
    table.merge(
        batch.name,
        updates_df,
        lambda target_df, source_df: _aggregate_latest_metrics(
            target_df.unionByName(source_df)
        ),
        notes=batch.notes,
    )


def load_figures(
    table: UpsertTable, feeds: FeedReader, batches: int = DEFAULT_BATCH_COUNT
) -> None:
    """Upsert new reports into the summary in arrival order, using ``batches`` batches per feed.

    Progress is tracked per feed, so one feed may lag behind the other.
    """
    pending_batches = [
        Batch(batch.name, select_feed_metrics(feed, batch.rows), batch.notes)
        for feed in (TESTING, VACCINATION)
        for batch in _get_pending_feed_batches(table, feeds, feed, batches)
    ]
    for batch in sorted(pending_batches, key=lambda batch: batch.name):
        merge_latest_metrics(table, batch)


def current_figures(table: UpsertTable) -> DataFrame:
    """Return the stored summary with each metric's report date. Unreported metrics default to 0."""
    rank_columns = [f"{metric}_rank" for metric in METRICS]
    return table.read().drop(*rank_columns).fillna(0, list(METRICS))
