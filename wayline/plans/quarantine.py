"""Splitting an export into clean and quarantined tables.

A load that stops at the first faulty record keeps all the others waiting. Here every record that breaks a rule is set aside with the rules
it breaks, and the rest can be loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.findings import checks_frame
from wayline.plans import contracts as C
from wayline.plans.quality import QualityRules
from wayline.sources.maintenance import parse_id
from wayline.sources.tables import FrameSources, Sources

EVIDENCE_SCHEMA = "table_name string, record_id string, check_id string, severity string, source_rows bigint"


def failing_records(rules: QualityRules) -> DataFrame:
    """Every record that breaks a rule of severity critical or error, once per rule, with the number of rows that have its id.

    ``record_id`` is the stored text of the table's first column. Records whose id is missing or can't be read are told apart only by that text: all of them are listed if
    one fails.
    """
    serious = [p for p in rules.record_parts() if any(c.severity != "warning" for c in p.checks)]
    checks = [c for p in serious for c in p.checks]
    failed = rules.failed(serious).groupBy("check_id", "key").agg(F.sum("weight").alias("weight")).checkpoint()
    totals = failed.groupBy("check_id").agg(F.sum("weight").alias("failed_count")).join(F.broadcast(checks_frame(rules.spark, checks)), "check_id")
    graded = rules.raise_duplicate_severity(totals.withColumn("sample_keys", F.array().cast("array<string>")))
    named = failed.join(F.broadcast(graded.where("severity != 'warning'").select("check_id", "table_name", "severity")), "check_id")
    ids = []
    for table in C.DATA_TABLES:
        frame = rules.sources.get(table)
        if frame is not None:
            stored, key = frame.columns[0], parse_id("record_id") if table == "maintenance_log" else F.col("record_id").cast("bigint")
            ids.append(frame.groupBy(F.col(stored).cast("string").alias("record_id")).agg(F.count("*").alias("source_rows")).select(
                F.lit(table).alias("_table"), "record_id", key.alias("_key"), "source_rows"))
    if not ids:
        return rules.spark.createDataFrame([], EVIDENCE_SCHEMA)
    stored_ids = reduce(DataFrame.unionByName, ids)
    return named.join(stored_ids, (F.col("table_name") == F.col("_table")) & F.col("key").eqNullSafe(F.col("_key"))).select(
        "table_name", "record_id", "check_id", "severity", "source_rows")


def quarantine_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write ``out/clean/<table>.parquet``, ``out/quarantined/<table>.parquet`` and ``out/evidence``; return the evidence.

    Exactly repeated rows are first reduced to one, and the rules see the reduced tables. All rows that have a failing record's id are quarantined, with their
    values unchanged. Both copies together are the reduced table. Warnings don't quarantine, nor do findings about whole tables. ``clean`` can be read like the export itself.
    """
    given, out = Sources(spark, folder), out.rstrip("/")
    reduced = {t: given[t].dropDuplicates().checkpoint() for t in C.DATA_TABLES if given.has(t)}
    failing_records(QualityRules(spark, FrameSources(spark, reduced))).write.parquet(f"{out}/evidence")
    evidence = spark.read.parquet(f"{out}/evidence")
    for table, frame in reduced.items():
        listed = evidence.where(F.col("table_name") == table).select("record_id").distinct()
        failing = frame[frame.columns[0]].cast("string").eqNullSafe(listed.record_id)
        frame.join(listed, failing, "left_anti").write.parquet(f"{out}/clean/{table}.parquet")
        frame.join(listed, failing, "left_semi").write.parquet(f"{out}/quarantined/{table}.parquet")
    return evidence
