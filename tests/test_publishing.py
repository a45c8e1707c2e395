"""Loading, building and publishing on lasting folders, and what stops them."""

import csv
import json

import pytest
from wayline.plans.marts import clean_deliveries
from wayline.sources import sinks


def statuses(frame):
    return {r.status for r in frame.collect()}


def test_other_tools_read_the_reports(spark, tmp_path):
    rows = [("a", ["1", "2"]), ('say "x", y', []), ("two\nlines", ['"'])]
    frame = spark.createDataFrame(rows, "name string, keys array<string>").coalesce(1)
    paths = sinks.write_report(frame, str(tmp_path / "report"))
    with open(next((tmp_path / "report" / "csv").glob("*.csv")), newline="") as file:
        read = list(csv.reader(file))
    assert read[0] == ["name", "keys"] and [(name, json.loads(keys)) for name, keys in read[1:]] == rows
    again = sinks.read_csv_text(spark, paths["csv"], frame.columns).collect()
    assert [(r.name, json.loads(r["keys"])) for r in again] == rows
    assert sorted(map(tuple, spark.read.schema(frame.schema).json(paths["json"]).collect())) == sorted(rows)
