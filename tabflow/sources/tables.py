"""Input table schemas and the readers that validate them."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tabflow.errors import InputError
from tabflow.sources.csv_lines import is_csv
from tabflow.sources.csv_tables import read_csv
from tabflow.sources.storage import StoragePath, escape_glob

# Maps each declared type to the source types that may be cast to it.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


def load_table(
    spark: SparkSession,
    path: str,
    name: str = "the table",
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a Parquet or CSV table. CSV column types are inferred unless given in ``types``."""
    try:
        return (
            read_csv(spark, path, types)
            if is_csv(spark, path)
            else spark.read.parquet(path)
        )
    except (PySparkException, Py4JJavaError) as exc:
        raise InputError(f"cannot load {name}: {path} is absent or unreadable") from exc


@dataclass(frozen=True)
class Table:
    """A table stored in a data directory as a ``<name>.parquet`` file or directory.

    ``headers`` maps column names to the aliases that source files may use.
    """

    name: str
    schema: str
    headers: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def types(self) -> dict[str, str]:
        """The declared type of each column, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, optional: Collection[str] = ()
    ) -> DataFrame:
        """Load the table from a data directory."""
        return self.load(spark, self.path(data_dir), optional)

    def load(
        self, spark: SparkSession, path: str, optional: Collection[str] = ()
    ) -> DataFrame:
        """Load the table from Parquet, a ``.csv`` file or a directory of CSV files.

        Raises :class:`InputError` if the input is unreadable or does not match the schema.
        """
        header_to_column = {header: name for name, header in self.headers.items()}
        types = self.types | {
            header: self.types[name] for header, name in header_to_column.items()
        }
        rows = load_table(spark, path, self.name, types)
        renames = {
            old: new for old, new in header_to_column.items() if new not in rows.columns
        }
        if renames:
            rows = rows.toDF(*(renames.get(column, column) for column in rows.columns))
        return self.conform(rows, optional)

    def conform(self, rows: DataFrame, optional: Collection[str] = ()) -> DataFrame:
        """Validate, select and cast the declared columns; ``optional`` columns may be missing.

        Simply reading with the declared schema would silently fill a renamed column with nulls.
        """
        actual_types = dict(rows.dtypes)
        errors, select_exprs = [], []
        for name, expected_type in self.types.items():
            if name not in actual_types:
                if name not in optional:
                    errors.append(f"column {name} is missing")
            elif actual_types[name] == expected_type:
                select_exprs.append(name)
            elif actual_types[name] in (
                "void",
                *_COMPATIBLE_TYPES.get(expected_type, ()),
            ):
                select_exprs.append(f"CAST({name} AS {expected_type}) AS {name}")
            else:
                errors.append(
                    f"column {name} is {actual_types[name]}, not {expected_type}"
                )
        if errors:
            raise InputError(f"cannot load {self.name}: {'; '.join(errors)}")
        return (
            rows
            if select_exprs == list(actual_types)
            else rows.selectExpr(*select_exprs)
        )

    def stream(
        self, spark: SparkSession, data_dir: str, batch_size: int = 2**38
    ) -> DataFrame:
        """Stream the table's files as they arrive, about ``batch_size`` bytes per micro-batch.

        The schema of any existing files is validated first with :meth:`read`.
        """
        table_path = StoragePath(spark, self.path(data_dir))
        if table_path.exists() and table_path.size():
            self.read(spark, data_dir)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        pattern = f"{escape_glob(data_dir)}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_size
        )
        return reader.parquet(pattern)


_APPLICANT_SCHEMA = (
    "income bigint, age bigint, experience bigint, marital string, house string, car string, "
    "profession string, city_name string, state_name string, job_years bigint, house_years bigint"
)
_PASSENGER_SCHEMA = (
    "pclass bigint, full_name string, sex string, age double, sibsp bigint, parch bigint, "
    "ticket string, fare double, cabin string, embarked string"
)

CASE_REPORTS = Table(
    "case_reports",
    "row_id bigint, report_date string, report_time string, state_name string, "
    "resident_cases string, visitor_cases string, cured bigint, deaths bigint, confirmed bigint, "
    "received_at timestamp_ntz",
)
TESTING_REPORTS = Table(
    "testing_reports",
    "row_id bigint, report_date string, state_name string, total_samples double, "
    "negative_samples string, positive_samples double, received_at timestamp_ntz",
)
VACCINATION_REPORTS = Table(
    "vaccination_reports",
    "row_id bigint, updated_on string, state_name string, total_doses double, site_count double, "
    "total_individuals double, received_at timestamp_ntz",
)
STATE_ALIASES = Table("state_aliases", "alias_name string, canonical_name string")
LOAN_HISTORY = Table(
    "loan_history",
    f"loan_id bigint, {_APPLICANT_SCHEMA}, risk_flag int",
    headers={
        "loan_id": "Id",
        "income": "Income",
        "age": "Age",
        "experience": "Experience",
        "marital": "Married/Single",
        "house": "House_Ownership",
        "car": "Car_Ownership",
        "profession": "Profession",
        "city_name": "CITY",
        "state_name": "STATE",
        "job_years": "CURRENT_JOB_YRS",
        "house_years": "CURRENT_HOUSE_YRS",
        "risk_flag": "Risk_Flag",
    },
)
LOAN_REQUESTS = Table(
    "loan_requests",
    f"request_id bigint, submitted_at timestamp_ntz, applicant_id bigint, {_APPLICANT_SCHEMA}",
)
PROFESSION_GROUPS = Table(
    "profession_groups", "profession string, profession_group string"
)
PASSENGERS = Table(
    "passengers",
    f"passenger_id bigint, survived int, {_PASSENGER_SCHEMA}",
    headers={
        "passenger_id": "PassengerId",
        "survived": "Survived",
        "pclass": "Pclass",
        "full_name": "Name",
        "sex": "Sex",
        "age": "Age",
        "sibsp": "SibSp",
        "parch": "Parch",
        "ticket": "Ticket",
        "fare": "Fare",
        "cabin": "Cabin",
        "embarked": "Embarked",
    },
)
PASSENGER_REQUESTS = Table(
    "passenger_requests",
    f"request_id bigint, submitted_at timestamp_ntz, passenger_id bigint, {_PASSENGER_SCHEMA}",
)
CSV_FILES = Table(
    "csv_files",
    "file_id bigint, dataset string, file_name string, received_at timestamp_ntz, csv_text string",
)
