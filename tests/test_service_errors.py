"""Error reports, on log lines made up for the tests."""

import datetime as dt

from ehrspark.logs import read_service_logs, service_errors

API = """    at boot (before any entry)
[2026-01-02T03:04:05.006Z] [ERROR] refused
more words
    at connect (db.js:1)
    at main (app.js:9)
[2026-01-02T03:04:06.000Z] [INFO] started
    at nowhere (no error)
[2026-01-02T03:04:07.000Z] [ERROR] refused
[2026-13-45T03:04:07.000Z] [ERROR] impossible time, part of the entry above
at connect (db.js:1)
[2026-01-02T03:04:08.000Z] [ERROR] refused
"""


def report(lines):
    return {(r.ServiceName, r.message, r.origin): (r.occurrences, r.first_seen, r.last_seen) for r in service_errors(lines).collect()}


def at(second, thousandth=0):
    return dt.datetime(2026, 1, 2, 3, 4, second, thousandth * 1000)


def test_errors_of_log_files_read_in_many_splits(spark, tmp_path):
    (tmp_path / "api.err.log").write_text(API)
    (tmp_path / "mcp.err.log").write_text("    at other (file.js:1)\n[2026-01-02T03:04:09.000Z] [ERROR] refused\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        lines = read_service_logs(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 4
        assert report(lines) == {
            ("api", "refused", "at connect (db.js:1)"): (2, at(5, 6), at(7)),
            ("api", "refused", None): (1, at(8), at(8)),
            ("mcp", "refused", None): (1, at(9), at(9))}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_without_file_or_text_and_empty_logs(spark):
    schema = "ServiceName string, file string, place long, line string"
    first = "[2026-01-02T03:04:05.000Z] [ERROR] "
    rows = [(None, None, 1, first), (None, None, 2, None), (None, None, 3, "   at a  "), ("api", "f", None, "at b")]
    assert report(spark.createDataFrame(rows, schema)) == {(None, "", "at a"): (1, at(5), at(5))}
    assert report(spark.createDataFrame([], schema)) == {}
