"""Failure stretches on a made-up run history that spans several months."""

from datetime import datetime as at

from closingbell.operators.runs import run_incidents


def test_incidents_cross_months_and_ties_put_failures_first(spark):
    # Keys and error texts are made up for the test.
    rows = [
        ("a", at(2024, 1, 5), "success", None),
        ("a", at(2024, 1, 9), "fail", "x\n GET /?access_key=made-up&b=1 \n\n"), ("a", at(2024, 3, 1), "fail", "timeout"),
        ("a", at(2024, 3, 1), "start", None), ("a", at(2024, 5, 2), "fail", "timeout"), ("a", at(2024, 5, 2), "success", None),
        ("a", at(2024, 5, 3), "fail", None),
        ("b", at(2024, 2, 1), "fail", " \n"), (None, at(2024, 2, 1), "success", None), (None, at(2024, 2, 2), "fail", "disk"),
    ]
    found = run_incidents(spark.createDataFrame(rows, "pipeline_name string, timestamp timestamp, status string, logs string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", at(2024, 1, 9), at(2024, 1, 5), at(2024, 5, 2), 3, ["GET /?access_key=***&b=1", "timeout"]),
        ("a", at(2024, 5, 3), at(2024, 5, 2), None, 1, []),
        ("b", at(2024, 2, 1), None, None, 1, []),
        (None, at(2024, 2, 2), at(2024, 2, 1), None, 1, ["disk"]),
    ], key=str)
