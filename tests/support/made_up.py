"""Builders for small test input tables. All rows, including the malformed text, are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabflow.sources import tables

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}
START_TIME = datetime(2024, 3, 1)

LOAN_HEADER = (
    "Id,Income,Age,Experience,Married/Single,House_Ownership,Car_Ownership,Profession,CITY,STATE,"
    "CURRENT_JOB_YRS,CURRENT_HOUSE_YRS,Risk_Flag"
)
DEFAULT_APPLICANT = dict(
    income=500_000,
    age=40,
    experience=10,
    marital="single",
    house="rented",
    car="no",
    profession="Baker",
    city_name="Ash",
    state_name="North",
    job_years=5,
    house_years=10,
)
DEFAULT_PASSENGER = dict(
    pclass=2,
    full_name="Roe, Mr. A",
    sex="male",
    age=30.0,
    sibsp=0,
    parch=0,
    fare=10.0,
    embarked="S",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name, rows, first_id=1):
    """Build an Arrow table from dicts.

    Omitted IDs, timestamps and file names are generated sequentially; other columns default to null.
    """
    column_types = TABLES[table_name].types
    records = []
    for index, row in enumerate(rows):
        timestamp = START_TIME + timedelta(hours=index)
        defaults = {
            "received_at": timestamp,
            "submitted_at": timestamp,
            "file_name": f"{index}.csv",
        }
        records.append({next(iter(column_types)): first_id + index, **defaults, **row})
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in column_types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame from dicts using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].schema
    )


def make_uploads_df(spark, dataset, *csv_texts):
    """Build an uploads DataFrame with one file per CSV string."""
    return make_df(
        spark, "csv_files", [dict(dataset=dataset, csv_text=text) for text in csv_texts]
    )


def append_table_file(folder, table_name, rows):
    """Atomically add a Parquet file to a table so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def create_data_dir(folder, **rows):
    """Create a data directory with the given rows per table, leaving the other tables empty."""
    for name in TABLES:
        append_table_file(folder, name, make_arrow_table(name, rows.get(name, [])))
    return str(folder)


def make_loan_csv_line(loan_id, city="Ash", state="North", label=0, income=500_000):
    """Return one loan CSV record matching ``LOAN_HEADER``."""
    return (
        f"{loan_id},{income},40,10,single,rented,no,Baker,{city},{state},5,10,{label}"
    )


def _make_edge_case_feed_rows():
    names = [
        "",
        " ",
        'Quote "d", Isle',
        "two\nlines",
        "\U0001d538stral",
        "Ａwide",
        "#1",
        None,
    ]
    dates = [
        "29/2/2023",
        "29-2-2024",
        "1/2-2024",
        " 9-3-2024 ",
        "1-1-0000",
        "9-3-2024\n",
        "",
        None,
    ]
    counts = ["1e3", "-.5", "5.", "1e30", "0x10", " +7 ", "\t7", "1E-999999999"]
    amounts = [0.0, -4.0, 2.5, nan, inf, 1e19, -(2.0**62), None]
    cases, testing, vaccination = [], [], []
    for i, name in enumerate(
        [*names, "Aurelmark", "Awaiting transfer between states", "kestrany"]
    ):
        for j, date in enumerate(dates):
            count = counts[(i + j) % 8]
            amount = amounts[(i + 2 * j) % 8]
            report = dict(state_name=name, report_date=date, updated_on=date)
            cases.append(
                dict(report, resident_cases=count, confirmed=i - j, deaths=j or None)
            )
            testing.append(dict(report, total_samples=amount, negative_samples=count))
            vaccination.append(
                dict(report, total_doses=float(j), total_individuals=amount)
            )
    return dict(
        case_reports=cases * 2, testing_reports=testing, vaccination_reports=vaccination
    )


def _make_edge_case_files():
    duplicate_csv = "Updated On,State,Total Doses Administered\n2/3/2024,Isle,5\n2/3/2024,Isle,junk\n"
    texts_by_dataset = {
        "cases": [
            None,
            "﻿\r\n\n",
            'Date,"Time\n1/1/2024,x\n',
            '\n"Date",Time,State,State,Confirmed\r\n,,"a ""b"", c",other,"-"\r\n\r\nx,,"",,1e2\n',
            'State,Cured\nIsle,3\nIs"le,3\n"Isle"x,3\nIsle,3,\n \nAurelmark,1',
            "Date,Time,State,Confirmed\n"
            + "".join(f"1/3/2024,,S{i},{i}\n" for i in range(4100)),
        ],
        "testing": [
            "Date,State,TotalSamples\n2/3/2024,Isle,1\n2-3-2024,Isle,NA\n1-3-2024,Isle,7.9",
        ],
        "vaccination": [
            duplicate_csv,
            duplicate_csv,
            "Date,Updated On,State\n1-1-2024,2024-2-2,Isle",
        ],
        "loans": [
            "\n".join(
                [
                    LOAN_HEADER,
                    make_loan_csv_line(-1),
                    make_loan_csv_line(-1, label=1),
                    make_loan_csv_line(""),
                ]
            ),
            "\n".join(
                [
                    LOAN_HEADER,
                    make_loan_csv_line(10**12),
                    make_loan_csv_line(10**12 + 1, "Elm", label="NA"),
                ]
            ),
            "\n".join(
                [
                    LOAN_HEADER,
                    make_loan_csv_line(-2, label=2**31),
                    make_loan_csv_line("+3.0", income=" 5"),
                ]
            ),
            "Age,Id\n-,1\n30.0,+2\n,\n9223372036854775808,3",
        ],
        "passengers": [
            'Name,Age,Fare\n" Roe, Mr. ""C"" É",1e1,.5\n-,inf,1\nx,1d,1\nNone,,'
        ],
    }
    return [
        dict(dataset=dataset, file_name="odd.csv", csv_text=text)
        for dataset, csv_texts in texts_by_dataset.items()
        for text in csv_texts
    ]


def _make_edge_case_loan_and_passenger_rows():
    loans = [
        dict(DEFAULT_APPLICANT, risk_flag=0),
        dict(DEFAULT_APPLICANT, city_name="Gone", risk_flag=1),
        {},
    ]
    loans += [
        dict(DEFAULT_APPLICANT, city_name="", state_name="", risk_flag=int(i < 3))
        for i in range(20)
    ]
    applications = [
        {},
        dict(DEFAULT_APPLICANT, age=10**6),
        dict(DEFAULT_APPLICANT, age=-(10**6), city_name=""),
    ]
    passengers = [
        {},
        dict(DEFAULT_PASSENGER, age=inf, fare=nan, full_name="Mr. Roe", survived=1),
        dict(DEFAULT_PASSENGER, sibsp=-1, embarked="", survived=0),
        dict(DEFAULT_PASSENGER, sex="a/b", pclass=-1, age=None, survived=1),
        dict(DEFAULT_PASSENGER, pclass=None, full_name="Roe, MR. A", survived=7),
    ]
    return dict(
        loan_history=loans,
        loan_requests=applications,
        passengers=passengers,
        passenger_requests=passengers,
    )


def copy_with_edge_case_rows(data_dir, folder):
    """Copy a data directory to ``folder`` and append edge-case rows for every rule."""
    edge_cases = {
        **_make_edge_case_feed_rows(),
        **_make_edge_case_loan_and_passenger_rows(),
        "csv_files": _make_edge_case_files(),
    }
    for name in TABLES:
        append_table_file(folder, name, pq.read_table(f"{data_dir}/{name}.parquet"))
        append_table_file(
            folder,
            name,
            make_arrow_table(name, edge_cases.get(name, []), first_id=10**12),
        )
    return str(folder)
