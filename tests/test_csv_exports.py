"""Tests for reading CSV exports with per-file headers, using synthetic valid and malformed data."""

import gzip
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import regexp_extract

from hydroprofile.plans.exports import ingest_exports
from hydroprofile.runtime import setting
from hydroprofile.sources import csv_exports, csv_headers
from hydroprofile.sources.csv_exports import CsvExports, read_observations
from hydroprofile.sources.versioned import VersionedTable, read_published
from hydroprofile.streaming.exports import ExportIngestJob
from tests.comparison import assert_same_table, get_physical_plan, collect_rows
from tests.faults import crash_after

CORE_HEADER = "time,latitude,longitude,pres_adjusted,temp_adjusted"
FILES = {
    "flagged.csv": [
        "",
        "  ",
        f"{CORE_HEADER},pres_adjusted_qc,temp_adjusted_qc",
        "UTC,degrees_north,degrees_east,decibar,degree_Celsius,,",
        "t1,1,2,3,4,1,1",
        "t1,1,2,3,4,1,1",
        "\t",
        "t2,1,2,3,4, 1,1",
        f"{CORE_HEADER},pres_adjusted_qc,temp_adjusted_qc",
        "t3,1,2",
        "t4,1,2,3,5,1,1" + ",surplus" * 140_000,
    ],
    "year=2020/re ordered [100%].csv": [
        '"temp_adjusted","a,""b""",longitude,latitude,pres_adjusted,"time"',
        ' 6 ,"Ström, ""Q""",2,1,3,"t,5"',
        '7,back\\slash\\,2,1,3,""',
        "#8,,2,1,3,t6",
    ],
    "upper_case.csv.gz": [
        f"{CORE_HEADER},PRES_ADJUSTED_QC,TEMP_ADJUSTED_QC",
        "t7,1,2,3,9,4,4",
    ],
    "one_flag.csv": [f"\ufeff{CORE_HEADER},temp_adjusted_qc\r", "t8,1,2,3,-inf,4\r"],
    "lacking.csv": [" time,latitude,longitude,pres_raw,", "t9,1,2,3,"],
    "header_only.csv": [CORE_HEADER],
    "blank.csv": ["", " "],
}
EXPECTED_CLEAN_ROWS = [
    ("flagged", "t1", 1, 2, 3, 4),
    ("flagged", "t1", 1, 2, 3, 4),
    ("flagged", "t4", 1, 2, 3, 5),
    ("one_flag", "t8", 1, 2, 3, float("-inf")),
    ("re", "t,5", 1, 2, 3, 6),
    ("upper_case", "t7", 1, 2, 3, 9),
]


def write(directory, files):
    for name, lines in files.items():
        path = directory / name
        content = "".join(f"{line}\n" for line in lines).encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(directory)


def extract_file_stem():
    return regexp_extract("path", r"/(\w+)[^/]*$", 1)


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return write(tmp_path_factory.mktemp("exports"), FILES)


@pytest.fixture(scope="module")
def exports(spark, location):
    return CsvExports(spark, location, extract_file_stem())


def test_records_are_read_as_strings_using_per_file_headers(exports):
    assert Counter(
        collect_rows(exports.records(["time", "temp_adjusted", "pres_adjusted_qc"]))
    ) == {
        ("flagged", "UTC", "degree_Celsius", None): 1,
        ("flagged", "t1", "4", "1"): 2,
        ("flagged", "t2", "4", " 1"): 1,
        ("flagged", "time", "temp_adjusted", "pres_adjusted_qc"): 1,
        ("flagged", "t3", None, None): 1,
        ("flagged", "t4", "5", "1"): 1,
        ("re", "t,5", " 6 ", None): 1,
        ("re", None, "7", None): 1,
        ("re", "t6", "#8", None): 1,
        ("upper_case", "t7", "9", None): 1,
        ("one_flag", "t8", "-inf", None): 1,
        ("lacking", None, None, None): 1,
    }


def test_arbitrary_columns_can_be_selected(exports):
    actual = collect_rows(
        exports.records(['a,"b"', "nowhere"]).filter("file_id = 're'").drop("file_id")
    )
    assert set(actual) == {('Ström, "Q"', None), ("back\\slash\\", None), (None, None)}


def test_records_plan_scans_once_and_extracts_each_field_once(exports):
    plan = get_physical_plan(exports.records(["time", "latitude", "temp_adjusted"]))
    assert len(re.findall(r"^\(\d+\) Scan csv", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"fields#\d+\[", plan)) == 3


def test_reads_empty_missing_and_malformed_fields_and_keeps_duplicates(spark, tmp_path):
    lines = ["a,b", ",", '"",""', "x", "x", '" ",""""', 'x"y,"z', '"']
    records_df = CsvExports(spark, write(tmp_path, {"odd.csv": lines})).records(
        ["a", "b", "c"]
    )
    assert Counter(collect_rows(records_df.drop("file_id"))) == {
        (None, None, None): 2,
        ("x", None, None): 2,
        (" ", '"', None): 1,
        ('x"y', '"z', None): 1,
        ("", None, None): 1,
    }


def test_validation_reports_every_file(exports):
    assert sorted(collect_rows(exports.validate())) == [
        ("blank", 0, 0, CORE_HEADER, False, False),
        ("flagged", 7, 7, "", True, True),
        ("header_only", 5, 0, "", True, False),
        ("lacking", 5, 1, "time,pres_adjusted,temp_adjusted", False, False),
        ("one_flag", 6, 1, "", True, False),
        ("re", 6, 3, "", True, False),
        ("upper_case", 7, 1, "", True, False),
    ]


def test_ingest_publishes_clean_readings_and_reports_invalid_files(
    spark, location, tmp_path, caplog
):
    assert (
        sorted(
            collect_rows(
                ingest_exports(spark, location, str(tmp_path), extract_file_stem())
            )
        )
        == EXPECTED_CLEAN_ROWS
    )
    assert (
        sorted(collect_rows(read_published(spark, str(tmp_path), "clean_readings")))
        == EXPECTED_CLEAN_ROWS
    )
    invalid_files = dict(
        collect_rows(read_published(spark, str(tmp_path), "invalid_exports"))
    )
    assert invalid_files == {
        "blank": CORE_HEADER,
        "lacking": "time,pres_adjusted,temp_adjusted",
    }
    assert "2 CSV files lack a required column" in caplog.text


def test_read_headers_reads_only_start_of_file(spark, tmp_path):
    # The file is deliberately truncated, so reading it to the end would fail.
    content = b"\n \ntime,latitude\n" + b"".join(b"%d,1\n" % n for n in range(300_000))
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content)[:-1000])
    (tmp_path / "b.csv.deflate").write_bytes(zlib.compress(b"time\n"))
    headers_df = csv_headers.read_headers(spark, str(tmp_path)).orderBy("path")
    assert [row.names for row in headers_df.collect()] == [
        ["time", "latitude"],
        ["time"],
    ]


def test_zero_byte_file_is_reported_as_invalid(spark, tmp_path):
    location = write(tmp_path, {"a.csv": [], "b.csv": [CORE_HEADER]})
    exports = CsvExports(spark, location, extract_file_stem())
    assert min(collect_rows(exports.validate())) == (
        "a",
        0,
        0,
        CORE_HEADER,
        False,
        False,
    )
    assert collect_rows(exports.invalid()) == [("a", CORE_HEADER)]


def test_records_are_unchanged_when_broadcast_limit_is_exceeded(exports, monkeypatch):
    expected = exports.records()
    monkeypatch.setattr(csv_exports, "MAX_BROADCAST_BYTES", 0)
    assert "Broadcast" not in get_physical_plan(exports.records())
    assert_same_table(exports.records(), expected)


def test_only_header_is_dropped_when_file_spans_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_exports, "SLICE_BYTES", 2500)
    lines = ["latitude,time", *(f"1,{i}" for i in range(2000))]
    location = write(tmp_path, {"long.csv": lines})
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        records_df = CsvExports(spark, location).records(["time"])
        assert sorted(int(row.time) for row in records_df.collect()) == list(
            range(2000)
        )


def test_empty_directory_has_no_records(spark, tmp_path):
    exports = CsvExports(spark, str(tmp_path))
    assert exports.records().isEmpty()
    assert exports.validate().isEmpty()


def test_read_observations_returns_all_columns(spark, tmp_path):
    df = read_observations(spark, write(tmp_path, {"a.csv": ["time,psal", "t,35.10"]}))
    assert (df.columns, collect_rows(df)) == (["time", "psal"], [("t", "35.10")])


def test_stream_ingests_each_file_exactly_once_across_restarts(spark, tmp_path):
    def run_ingest():
        job = ExportIngestJob(
            spark, location, str(tmp_path / "job"), extract_file_stem(), 4
        )
        return sorted(collect_rows(job.catch_up()))

    first_file, *remaining_files = FILES.items()
    location = write(tmp_path / "inbox", dict([first_file]))
    assert run_ingest() == EXPECTED_CLEAN_ROWS[:3]
    write(tmp_path / "inbox", dict(remaining_files))
    os.utime(tmp_path / "inbox" / "one_flag.csv", (1e9, 1e9))
    assert run_ingest() == EXPECTED_CLEAN_ROWS
    assert run_ingest() == EXPECTED_CLEAN_ROWS


def test_batch_replay_after_crash_does_not_duplicate_rows(spark, location, tmp_path):
    job = ExportIngestJob(spark, location, str(tmp_path), extract_file_stem())
    with crash_after(VersionedTable, "write"):
        job.catch_up()
    assert sorted(collect_rows(job.catch_up())) == EXPECTED_CLEAN_ROWS


def test_stream_does_not_load_whole_files_into_memory(spark, location, tmp_path):
    with setting(spark, "spark.sql.sources.binaryFile.maxLength", 1):
        assert ExportIngestJob(
            spark, location, str(tmp_path)
        ).catch_up().count() == len(EXPECTED_CLEAN_ROWS)
