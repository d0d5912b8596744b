"""One-hot encoded passenger and request tables, with a named column per port and title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.columns import quoted
from tabflow.operators.levels import learn_levels
from tabflow.operators.one_hot import OneHotEncoder
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.passengers.features import with_derived_columns
from tabflow.session import run_concurrently
from tabflow.sources.releases import Release, get_current_release, publish

# One-hot column prefix for each categorical column.
PREFIXES = {"embarked": "Embarked", "title": "Title"}


def _publish_flags(
    df: DataFrame, encoder: OneHotEncoder, port_mode: str | None, output_dir: str
) -> Release:
    imputed = df.withColumn("embarked", F.coalesce("embarked", F.lit(port_mode)))
    with publish(df.sparkSession, output_dir) as release:
        release.facts["usual_port"] = port_mode
        encoder.save(release)
        release.write("flags", encoder.encode(imputed).drop(*PREFIXES))
    return release


def publish_history(passengers: DataFrame, output_dir: str) -> Release:
    """Fit the one-hot encoder and port mode, and publish them with the passenger ``flags`` table."""
    df = with_derived_columns(passengers).select(
        F.col("passenger_id").alias("row_key"), *PREFIXES
    )
    encoder, levels = run_concurrently(
        df.sparkSession,
        lambda: OneHotEncoder.learn(df, PREFIXES),
        lambda: learn_levels(df, {"port": F.col("embarked")}),
    )
    return _publish_flags(df, encoder, levels["port"].mode, output_dir)


def publish_requests(requests: DataFrame, history_dir: str, output_dir: str) -> Release:
    """Publish the request ``flags`` table using only the state saved by :func:`publish_history`."""
    history_release = get_current_release(requests.sparkSession, history_dir)
    df = deduplicate_requests(
        with_derived_columns(requests), *PREFIXES
    ).withColumnRenamed("request_id", "row_key")
    return _publish_flags(
        df,
        OneHotEncoder.load(history_release),
        history_release.fact("usual_port"),
        output_dir,
    )


def summarise_active_flags(release: Release, row_source: str) -> DataFrame:
    """Return each published row's flag column count and its active port and title column names."""
    flags = OneHotEncoder.load(release).flags
    df = release.read("flags")

    def get_active_flag_name(source_column: str) -> Column:
        source_flags = [flag for flag in flags if flag.source == source_column]
        values = F.array(*(quoted(flag.stored_name) for flag in source_flags)).cast(
            "array<int>"
        )
        names = F.lit([flag.name for flag in source_flags]).cast("array<string>")
        return F.get(names, F.array_position(values, 1).cast("int") - 1)

    return df.select(
        F.lit(row_source).alias("row_source"),
        "row_key",
        F.lit(len(df.columns) - 1).alias("flag_columns"),
        get_active_flag_name("embarked").alias("port_column"),
        get_active_flag_name("title").alias("title_column"),
    )
