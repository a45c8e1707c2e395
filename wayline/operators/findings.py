"""Rule findings: failing-row counts and a few failing keys per check.

A check produces *failures*: rows of ``(check_id, key, weight)``. ``weight``
is the number of failing source rows the row stands for, so a check that
groups first (duplicate keys, per-vehicle counts) need not expand its groups
back into rows. ``summarise`` turns the failures of any number of checks into
one finding per check:

* ``failed_count`` is a plain grouped sum, combined map-side;
* ``sample_keys`` are the smallest failing keys, repeats included. The
  ``row_number() <= n`` filter plans as a ``WindowGroupLimit`` that keeps only
  n rows per check in every map task before the shuffle, so a check that
  fails on a third of all rows still moves only n rows per task.

Check metadata (severity, table, column, issue type) is a small table with
one row per declared check, joined by broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FINDING_SCHEMA = (
    "check_id string, severity string, table_name string, column_name string, "
    "issue_type string, failed_count bigint, sample_keys array<string>"
)
FINDING_COLUMNS = (
    "check_id", "severity", "table_name", "column_name", "issue_type", "failed_count",
    "sample_keys",
)
SEVERITIES = ("critical", "error", "warning")
FAILURE_SCHEMA = "check_id string, key bigint, weight bigint"


@dataclass(frozen=True)
class Check:
    """Declared metadata of one check."""

    check_id: str
    severity: str
    table_name: str
    column_name: str | None
    issue_type: str


@dataclass(frozen=True)
class RowRule:
    """A check decided on each row alone; ``failing`` NULL counts as passing."""

    check: Check
    failing: Column


def empty_failures(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FAILURE_SCHEMA)


def failures(frame: DataFrame, check_id: str, key: str | Column, weight: Column | None = None) -> DataFrame:
    """Every row of ``frame`` fails ``check_id``; ``key`` is its sample value."""
    k = F.col(key) if isinstance(key, str) else key
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    return frame.select(F.lit(check_id).alias("check_id"), k.cast("bigint").alias("key"), w.alias("weight"))


def row_rule_failures(frame: DataFrame, key: str | Column, rules: list[RowRule]) -> DataFrame:
    """Failures of many row rules over one table, evaluated in one scan."""
    if not rules:
        return empty_failures(frame.sparkSession)
    k = F.col(key) if isinstance(key, str) else key
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(r.failing, F.lit(False)), F.lit(r.check.check_id)) for r in rules
    ]))
    return frame.select(
        F.explode(failed).alias("check_id"), k.cast("bigint").alias("key"),
        F.lit(1).cast("bigint").alias("weight"),
    )


def checks_frame(spark: SparkSession, checks: list[Check]) -> DataFrame:
    rows = [(c.check_id, c.severity, c.table_name, c.column_name, c.issue_type) for c in checks]
    return spark.createDataFrame(
        rows, "check_id string, severity string, table_name string, column_name string, issue_type string"
    ).dropDuplicates(["check_id"])


def summarise(spark: SparkSession, failed: DataFrame, checks: list[Check],
              max_samples: int = 5) -> DataFrame:
    """One finding per check with at least one failing row."""
    counts = failed.groupBy("check_id").agg(F.sum("weight").cast("bigint").alias("failed_count"))
    # A weighted row stands for ``weight`` failing rows; at most max_samples
    # copies of it can reach the sample.
    expanded = failed.where(F.col("key").isNotNull()).select(
        "check_id", F.explode(F.array_repeat(F.col("key"), F.least(F.col("weight"), F.lit(max_samples)).cast("int"))).alias("key")
    )
    first = Window.partitionBy("check_id").orderBy("key")
    samples = (
        expanded.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") <= max_samples)
        .groupBy("check_id")
        .agg(F.sort_array(F.collect_list(F.struct("_n", "key"))).alias("_s"))
        .select("check_id", F.transform("_s", lambda s: s["key"].cast("string")).alias("sample_keys"))
    )
    meta = checks_frame(spark, checks)
    found = (
        counts.where(F.col("failed_count") > 0)
        .join(F.broadcast(meta), "check_id")
        .join(samples, "check_id", "left")
        .withColumn("sample_keys", F.coalesce("sample_keys", F.array().cast("array<string>")))
    )
    return found.select(*FINDING_COLUMNS)


def literal_findings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Findings known from metadata alone (absent tables or columns)."""
    return spark.createDataFrame(rows, FINDING_SCHEMA)


def severity_rank(column: str = "severity") -> Column:
    return (
        F.when(F.col(column) == "critical", 0)
        .when(F.col(column) == "error", 1)
        .when(F.col(column) == "warning", 2)
        .otherwise(3)
    )


def ordered_report(findings: DataFrame) -> DataFrame:
    """Findings by severity (critical first), table and check."""
    return findings.orderBy(severity_rank(), F.col("table_name").asc_nulls_last(), "check_id")


def gate(findings: DataFrame, fail_on: str = "error") -> DataFrame:
    """Counts by severity per table and overall, with the overall status."""
    if fail_on not in (*SEVERITIES, "none"):
        raise ValueError(f"fail_on must be one of {SEVERITIES + ('none',)}")
    threshold = {"critical": 0, "error": 1, "warning": 2, "none": -1}[fail_on]
    sev = F.col("severity")

    def counts(frame):
        return (
            F.count(F.when(sev == "critical", 1)).cast("bigint").alias("critical_count"),
            F.count(F.when(sev == "error", 1)).cast("bigint").alias("error_count"),
            F.count(F.when(sev == "warning", 1)).cast("bigint").alias("warning_count"),
        )

    per_table = findings.groupBy("table_name").agg(*counts(findings))
    overall = findings.agg(
        *counts(findings),
        F.count(F.when(severity_rank() <= F.lit(threshold), 1)).alias("_failing"),
        F.count(F.lit(1)).alias("_all"),
    )
    status = (
        F.when(F.col("_failing") > 0, "failed")
        .when(F.col("_all") > 0, "passed_with_warnings")
        .otherwise("passed")
    )
    overall = overall.select("*", status.alias("status"))
    all_row = overall.select(F.lit("ALL").alias("table_name"), "critical_count", "error_count",
                             "warning_count", "status")
    tables = per_table.crossJoin(F.broadcast(overall.select("status")))
    return tables.unionByName(all_row)
