"""Clean regional feeds, publish reports, and train and apply classifiers on Spark."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from tabflow.commands import CommandLine
from tabflow.operators.lookup import Lookup
from tabflow.operators.splitting import DEFAULT_SEED
from tabflow.plans import any_table
from tabflow.plans.loans import applicants
from tabflow.plans.loans import jobs as loan_jobs
from tabflow.plans.loans import queries as loan_queries
from tabflow.plans.loans.model import LoanModel
from tabflow.plans.passengers import jobs as passenger_jobs
from tabflow.plans.passengers import queries as passenger_queries
from tabflow.plans.regional import incremental, reports
from tabflow.plans.regional import jobs as regional_jobs
from tabflow.plans.regional import queries as regional_queries
from tabflow.plans.regional.feeds import FEEDS, FeedReader
from tabflow.plans.uploads import profiles
from tabflow.plans.uploads import queries as upload_queries
from tabflow.sources import tables
from tabflow.sources.batches import DEFAULT_BATCH_COUNT, Batch
from tabflow.sources.releases import (
    get_current_release,
    find_latest_release,
    publish_table,
)
from tabflow.sources.storage import StoragePath
from tabflow.sources.stored_tables import AppendOnlyTable, UpsertTable
from tabflow.sources.uploads import load_uploads
from tabflow.streaming import loans as loan_streams
from tabflow.streaming import passengers as passenger_streams
from tabflow.streaming import regional as regional_streams

_FEEDS = {feed.name: feed for feed in FEEDS}
_INCREMENTAL_LOADS = {
    "cases": (AppendOnlyTable, incremental.load_cases),
    "testing": (UpsertTable, incremental.load_testing),
    "summary": (UpsertTable, incremental.load_figures),
}
_STREAMS = {
    "feed-files": regional_streams.follow_feed_files,
    "state-summary": regional_streams.follow_state_summary,
    "national-totals": regional_streams.follow_national_totals,
    "positivity": regional_streams.follow_positivity,
    "rejections": loan_streams.follow_rejections,
    "location-risk": loan_streams.follow_location_risk,
}
_SCORING_STREAMS = {
    "loans": loan_streams.follow_applications,
    "passengers": passenger_streams.follow_requests,
}
_QUERIES = {
    name: function
    for module in (regional_queries, upload_queries, loan_queries, passenger_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__annotations__
    == {"spark": SparkSession, "data_dir": str, "return": DataFrame}
}

_OPTIONS = {
    "data": {"help": "folder that holds the input tables as <name>.parquet"},
    "output": {"help": "folder to publish to"},
    "model": {"help": "folder of the saved model"},
    "uploads": {
        "help": "folder of <dataset>/*.csv files, or a .parquet table of uploads"
    },
    "aliases": {
        "help": "Parquet or .csv table of state spellings and their replacements"
    },
    "history": {"help": "past loans as Parquet, a .csv file or a folder of them"},
    "groups": {"help": "Parquet or .csv table of professions and their groups"},
    "passengers": {
        "help": "listed passengers as Parquet, a .csv file or a folder of them"
    },
    "requests": {"help": "Parquet or .csv table of requests to score"},
    "rows": {"help": "any table as Parquet, a .csv file or a folder of them"},
    "columns": {"help": "names of some of its columns", "nargs": "+"},
    "risk": {
        "help": "output of refresh-risk or the location-risk stream, for newer rates"
    },
    "part": {"help": "name of a published table, such as series"},
    "state": {"help": "state whose case series is published"},
    "strict": {
        "help": "refuse a feed that has any malformed row",
        "action": "store_true",
    },
    "final": {
        "help": "fit on all labelled rows, holding none out",
        "action": "store_true",
    },
    "seed": {"help": "seed of the split", "type": int},
    "batches": {"help": "number of batches to cut the new rows into", "type": int},
    "every": {
        "help": "interval such as '1 minute'; without it the stream catches up and stops"
    },
    "feed": {"choices": _FEEDS},
    "table": {"choices": _INCREMENTAL_LOADS},
    "job": {"choices": _STREAMS},
    "form": {"choices": _SCORING_STREAMS},
    "name": {"choices": _QUERIES, "metavar": "NAME", "help": "one of %(choices)s"},
}

_CLI = CommandLine("tabflow", __doc__, _OPTIONS)
_command, main = _CLI.command, _CLI.main


def _load_uploads_and_aliases(
    spark: SparkSession, uploads: str, aliases: str
) -> tuple[DataFrame, Lookup]:
    return load_uploads(spark, uploads), Lookup.of(
        tables.STATE_ALIASES.load(spark, aliases)
    )


def _read_location_risk(spark: SparkSession, risk_dir: str) -> DataFrame:
    if release := find_latest_release(spark, risk_dir):
        return release.read("location_risk")
    return loan_streams.read_location_risk(spark, risk_dir)


@_command
def regional_report(
    spark: SparkSession,
    data: str,
    output: str,
    state: str = reports.PREFERRED_STATE,
    strict: bool = False,
) -> None:
    """Publish national totals, one state's time series and the latest metrics per state."""
    regional_jobs.run_report(spark, data, output, state, strict)


@_command
def report_from_files(
    spark: SparkSession,
    uploads: str,
    aliases: str,
    output: str,
    state: str = reports.PREFERRED_STATE,
) -> None:
    """Publish the regional report directly from CSV files."""
    regional_jobs.run_report_on_files(
        *_load_uploads_and_aliases(spark, uploads, aliases), output, state
    )


@_command
def summary_from_files(
    spark: SparkSession, uploads: str, aliases: str, output: str
) -> None:
    """Publish only the latest metrics per state, directly from CSV files."""
    regional_jobs.summarise_files(
        *_load_uploads_and_aliases(spark, uploads, aliases), output
    )


@_command
def clean_feed(
    spark: SparkSession, feed: str, data: str, output: str, strict: bool = False
) -> None:
    """Publish one cleaned feed and its rejected rows."""
    regional_jobs.clean_feed(spark, data, output, _FEEDS[feed], strict)


@_command
def export_series(spark: SparkSession, data: str, output: str) -> None:
    """Publish all case time series as CSV files partitioned by month."""
    regional_jobs.export_series(regional_queries.state_case_series(spark, data), output)


@_command
def load_new_reports(
    spark: SparkSession,
    table: str,
    data: str,
    output: str,
    batches: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Incrementally load the reports that arrived since a stored table's last batch."""
    table_cls, load = _INCREMENTAL_LOADS[table]
    load(table_cls(spark, output), FeedReader(spark, data), batches)


@_command
def audit_files(spark: SparkSession, uploads: str, output: str) -> None:
    """Publish each CSV file's record counts and its bad records."""
    profiles.audit_files(load_uploads(spark, uploads), output)


@_command
def ingest_feeds(spark: SparkSession, uploads: str, aliases: str, output: str) -> None:
    """Publish the cleaned records of all regional feed files."""
    regional_jobs.ingest_files(
        *_load_uploads_and_aliases(spark, uploads, aliases), output
    )


@_command
def ingest_counters(
    spark: SparkSession, uploads: str, aliases: str, output: str
) -> None:
    """Publish the cleaned feed files with every counter column found in their headers."""
    regional_jobs.ingest_counters(
        *_load_uploads_and_aliases(spark, uploads, aliases), output
    )


@_command
def ingest_loans(spark: SparkSession, uploads: str, output: str) -> None:
    """Publish the loan files as one typed table."""
    loan_jobs.ingest_files(load_uploads(spark, uploads), output)


@_command
def ingest_passengers(spark: SparkSession, uploads: str, output: str) -> None:
    """Publish the passenger files as one typed table."""
    passenger_jobs.ingest_files(load_uploads(spark, uploads), output)


@_command
def loan_job(
    spark: SparkSession,
    history: str,
    requests: str,
    groups: str,
    output: str,
    seed: int = DEFAULT_SEED,
) -> None:
    """Train the loan default model unless already trained, then score every application."""
    loan_jobs.run_scoring(spark, history, requests, groups, output, seed)


@_command
def train_loans(
    spark: SparkSession,
    history: str,
    groups: str,
    model: str,
    seed: int = DEFAULT_SEED,
    final: bool = False,
    output: str | None = None,
) -> None:
    """Publish a new loan default model version and, with --output, its train and test scores."""
    if final:
        loans = tables.LOAN_HISTORY.load(spark, history)
        loan_jobs.publish_final_model(
            loans, tables.PROFESSION_GROUPS.load(spark, groups), model
        )
    else:
        scores = loan_jobs.run_training(spark, history, groups, model, seed)
        if output is not None:
            publish_table(scores, output, "scores")


@_command
def score_loans(
    spark: SparkSession, requests: str, model: str, output: str, risk: str | None = None
) -> None:
    """Validate and score applications with a saved model."""
    rates = None if risk is None else _read_location_risk(spark, risk)
    loan_jobs.score_requests(
        tables.LOAN_REQUESTS.load(spark, requests), model, output, rates
    )


@_command
def update_applicants(
    spark: SparkSession, requests: str, model: str, output: str
) -> None:
    """Score one batch of applications and upsert it into the applicant scores table."""
    requests_df = tables.LOAN_REQUESTS.load(spark, requests)
    batch = Batch(StoragePath(spark, requests).fingerprint(), requests_df)
    release = get_current_release(spark, model)
    table = UpsertTable(spark, output)
    applicants.upsert_applicant_scores(
        table, batch, LoanModel.load(release), release.version
    )


@_command
def rescore_applicants(
    spark: SparkSession, requests: str, model: str, output: str
) -> None:
    """Refresh the applicant scores table using the latest saved model."""
    requests_df = tables.LOAN_REQUESTS.load(spark, requests)
    applicants.rescore(UpsertTable(spark, output), requests_df, model)


@_command
def amend_loans(spark: SparkSession, history: str, uploads: str, output: str) -> None:
    """Upsert uploaded amendments and new loans into the loan history and publish the result."""
    loans = tables.LOAN_HISTORY.load(spark, history)
    loan_jobs.upsert_history(loans, load_uploads(spark, uploads), output)


@_command
def refresh_risk(spark: SparkSession, history: str, uploads: str, output: str) -> None:
    """Update state and city default rates from uploaded loans, initializing the rates if needed."""
    loans = tables.LOAN_HISTORY.load(spark, history)
    if find_latest_release(spark, output) is None:
        loan_jobs.publish_location_risk(loans, output)
    loan_jobs.refresh_location_risk(loans, load_uploads(spark, uploads), output)


@_command
def retrain_loans(
    spark: SparkSession, history: str, uploads: str, groups: str, model: str
) -> None:
    """Retrain the saved loan default model with uploaded loans and publish a new version."""
    loans = tables.LOAN_HISTORY.load(spark, history)
    changes = load_uploads(spark, uploads)
    loan_jobs.retrain(
        loans, changes, tables.PROFESSION_GROUPS.load(spark, groups), model
    )


@_command
def survival_job(
    spark: SparkSession,
    passengers: str,
    requests: str,
    output: str,
    seed: int = DEFAULT_SEED,
) -> None:
    """Train the survival model unless already trained, then score every request."""
    passenger_jobs.run_scoring(spark, passengers, requests, output, seed)


@_command
def train_survival(
    spark: SparkSession,
    passengers: str,
    model: str,
    seed: int = DEFAULT_SEED,
    final: bool = False,
) -> None:
    """Train the survival model and publish a new version."""
    if final:
        passenger_jobs.publish_final_model(
            tables.PASSENGERS.load(spark, passengers), model
        )
    else:
        passenger_jobs.run_training(spark, passengers, model, seed)


@_command
def score_passengers(
    spark: SparkSession, requests: str, model: str, output: str
) -> None:
    """Validate and score passenger requests with a saved model."""
    passenger_jobs.score_requests(
        tables.PASSENGER_REQUESTS.load(spark, requests), model, output
    )


@_command
def score_passenger_files(
    spark: SparkSession, uploads: str, model: str, output: str
) -> None:
    """Score the unlabelled passenger files and publish the predictions as CSV."""
    passenger_jobs.score_files(load_uploads(spark, uploads), model, output)


@_command
def fill_modes(spark: SparkSession, rows: str, columns: list[str], output: str) -> None:
    """Impute missing values in the given columns of any table with each column's mode."""
    any_table.publish_imputed(tables.load_table(spark, rows), columns, output)


@_command
def learn_flags(
    spark: SparkSession, rows: str, columns: list[str], output: str
) -> None:
    """One-hot encode categorical columns of any table, dropping the first level of each."""
    any_table.fit_one_hot_encoding(
        tables.load_table(spark, rows), dict(zip(columns, columns)), output
    )


@_command
def apply_flags(spark: SparkSession, rows: str, model: str, output: str) -> None:
    """Apply the one-hot encoding published by learn-flags to new rows."""
    any_table.apply_one_hot_encoding(tables.load_table(spark, rows), model, output)


@_command
def stream(
    spark: SparkSession, job: str, data: str, output: str, every: str | None = None
) -> None:
    """Update a table as input files arrive, resuming from the last checkpoint."""
    _STREAMS[job](spark, data, output, every).awaitTermination()


@_command
def stream_scores(
    spark: SparkSession,
    form: str,
    data: str,
    model: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score each request once as it arrives, resuming from the last checkpoint."""
    _SCORING_STREAMS[form](spark, data, output, model, every).awaitTermination()


@_command
def locate(spark: SparkSession, output: str, part: str) -> None:
    """Print the path to the current version of a published table, for use by other tools."""
    release = get_current_release(spark, output)
    release.read(part)
    print(release.path(part))


@_command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Publish a named query's result, or show its first rows if --output is omitted."""
    result = _QUERIES[name](spark, data)
    if output is None:
        result.show(truncate=False)
    else:
        publish_table(result, output, name)
