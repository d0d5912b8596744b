"""Test WARC round trips, the on-disk format, and handling of incomplete or corrupt files."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tabflow.llm import duckdb_sql
from tabflow.llm.queries import warc_round_trip
from tabflow.llm.shards import committed_file
from tabflow.llm.warc import read_warc, write_warc
from tests.llm import support
from tests.llm.support import sort_rows, prose, make_partitioned_df
from tests.support.compare import assert_matches_sql

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, a third of which have identical content.
PAGE_ROWS = [
    (n, f"https://example.org/{n}", prose(n if n % 3 else 0, 150)) for n in range(240)
]


def read_archives(folder):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(folder).glob("v*/archives/*"))
    }


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        warc_round_trip(spark, data_dir), data_dir, duckdb_sql.WARC_RECORDS
    )


def test_files_are_sorted_size_limited_deterministic_and_match_manifest(
    spark, tmp_path
):
    size_options = {"max_file_bytes": 12_000, "shard_bytes": 60_000}
    manifest = write_warc(
        make_partitioned_df(spark, PAGE_ROWS, PAGE_SCHEMA, 1),
        str(tmp_path / "a"),
        **size_options,
    ).collect()
    write_warc(
        make_partitioned_df(spark, PAGE_ROWS[::-1], PAGE_SCHEMA, 7),
        str(tmp_path / "b c"),
        **size_options,
    )
    files = read_archives(tmp_path / "a")
    assert files == read_archives(tmp_path / "b c")
    assert 1 < len({name[:5] for name in files}) < len(files)
    assert max(map(len, files.values())) <= 12_000
    assert {row.name: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    content = gzip.decompress(b"".join(files.values()))
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert list(map(int, re.findall(rb"\nPage-ID: (\d+)", content))) == list(range(240))


def test_edge_case_rows_and_conflicting_columns(spark, output):
    # One synthetic URL and one synthetic payload deliberately mimic WARC record headers.
    large = "é" * 50
    small = "x" * 99
    long_page = "WARC/1.1\r\n\r\n" + prose(0, 900_000)
    rows = [
        (None, "u", large),
        (7, None, large),
        (7, None, large),
        (9, "a b\r\nPage-ID: 1", large),
    ]
    rows += [
        (1, "u", None),
        (2, "u", ""),
        (3, "u", small),
        (-3, "u", small),
        (3, "u", long_page),
    ]
    write_warc(
        support.add_conflicting_columns(
            make_partitioned_df(spark, rows, PAGE_SCHEMA), "payload"
        ),
        output,
    )
    actual = read_warc(spark, output).collect()
    assert sort_rows(
        (r.page_id, r.url, r.record_type, r.payload_bytes, r.refers_to, r.payload)
        for r in actual
    ) == sort_rows(
        [
            (None, "u", "revisit", 100, 7, None),
            (7, "about:blank", "response", 100, None, large.encode()),
            (7, "about:blank", "revisit", 100, 7, None),
            (9, "a%20b%0D%0APage-ID:%201", "revisit", 100, 7, None),
            (1, "u", "response", 0, None, b""),
            (2, "u", "response", 0, None, b""),
            (3, "u", "response", 99, None, small.encode()),
            (-3, "u", "response", 99, None, small.encode()),
            (3, "u", "response", len(long_page), None, long_page.encode()),
        ]
    )
    payloads = {row.record_id: row.payload for row in actual}
    assert len(payloads) == len(rows)
    assert {payloads[r.refers_to_record] for r in actual if r.refers_to} == {
        large.encode()
    }


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError), committed_file(
        (tmp_path / "f").as_uri()
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_read_ignores_files_not_in_manifest_and_rejects_truncated_files(spark, output):
    write_warc(make_partitioned_df(spark, PAGE_ROWS[:5], PAGE_SCHEMA), output)
    (path,) = Path(output).glob("v*/archives/*")
    path.with_name("99999-00000.warc.gz").write_bytes(path.read_bytes())
    assert read_warc(spark, output).count() == 5
    path.write_bytes(path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="size in the manifest"):
        read_warc(spark, output).count()


def test_empty_table(spark, output):
    assert (
        write_warc(make_partitioned_df(spark, [], PAGE_SCHEMA), output).collect() == []
    )
    assert read_warc(spark, output).collect() == []
