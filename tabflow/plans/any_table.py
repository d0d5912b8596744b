"""Domain-agnostic preprocessing jobs for model input tables. Each job publishes atomically."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tabflow.errors import InputError
from tabflow.operators.imputation import fill_with_modes
from tabflow.operators.one_hot import OneHotEncoder
from tabflow.sources.releases import get_current_release, publish, publish_table


def publish_imputed(
    df: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Impute missing values with each column's mode and publish the result as ``filled``."""
    _require_columns(df, columns)
    return publish_table(fill_with_modes(df, columns), output_dir, "filled")


def fit_one_hot_encoding(
    df: DataFrame,
    prefixes: Mapping[str, str],
    output_dir: str,
    baseline_levels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fit a one-hot encoder and publish it along with the encoded table, ``flags``.

    The one-hot columns replace their source columns.
    """
    _require_columns(df, prefixes)
    return _publish_one_hot_encoding(
        df, OneHotEncoder.learn(df, prefixes, baseline_levels), prefixes, output_dir
    )


def apply_one_hot_encoding(
    df: DataFrame, encoder_dir: str, output_dir: str
) -> DataFrame:
    """Encode new rows with the encoder from :func:`fit_one_hot_encoding` and publish ``flags``."""
    encoder_release = get_current_release(df.sparkSession, encoder_dir)
    _require_columns(df, encoder_release.fact("categories"))
    return _publish_one_hot_encoding(
        df,
        OneHotEncoder.load(encoder_release),
        encoder_release.fact("categories"),
        output_dir,
    )


def _publish_one_hot_encoding(
    df: DataFrame, encoder: OneHotEncoder, category_cols: Iterable[str], output_dir: str
) -> DataFrame:
    with publish(df.sparkSession, output_dir) as release:
        release.facts["categories"] = list(category_cols)
        encoder.save(release)
        return release.write("flags", encoder.encode(df).drop(*category_cols))


def _require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    if missing := [column for column in columns if column not in df.columns]:
        raise InputError(f"the table has no column {' or '.join(missing)}")
