"""Clean and quarantined copies of an export with known defects."""

import collections

import pytest
from pyspark.sql import functions as F

from wayline import catalog
from wayline.plans import defects
from wayline.plans.contracts import DATA_TABLES
from wayline.sources.tables import Sources


@pytest.fixture(scope="module")
def planted(spark, sf0001, tmp_path_factory):
    """An export with seven defects that the test makes up, quarantined twice."""
    folder = str(tmp_path_factory.mktemp("planted"))
    tables, manifest = defects.plant(spark, Sources(spark, sf0001))
    # An exactly repeated row is no defect once it is reduced, so the planted copy gets another code.
    copy = next(r for r in manifest.collect() if r.issue_type == "duplicate_primary_key")
    extra = tables["routes"].where(F.col("route_id") == int(copy.record_id)).limit(1).withColumn("route_code", F.lit("OTHER"))
    tables["routes"] = tables["routes"].unionByName(extra)
    defects.write_copies(tables, folder)
    outs = [str(tmp_path_factory.mktemp("out")) + "/run" for _ in range(2)]
    return folder, manifest.collect(), outs, [catalog.quarantine_run(spark, folder, out).collect() for out in outs]


def rows(frame):
    return collections.Counter(map(str, frame.collect()))


def test_both_copies_together_are_the_reduced_table(spark, planted):
    folder, _, outs, evidence = planted
    assert collections.Counter(evidence[0]) == collections.Counter(evidence[1])
    for table in DATA_TABLES:
        given = spark.read.parquet(f"{folder}/{table}.parquet")
        clean, held = (spark.read.parquet(f"{outs[0]}/{kind}/{table}.parquet") for kind in ("clean", "quarantined"))
        assert rows(clean) + rows(held) == rows(given.distinct())
        assert clean.schema == given.schema
        listed = {r.record_id: r.source_rows for r in evidence[0] if r.table_name == table}
        key = given.columns[0]
        assert {str(r[key]): r["count"] for r in held.groupBy(key).count().collect()} == listed
        assert not {str(r[key]) for r in clean.select(key).collect()} & listed.keys()
        assert rows(spark.read.parquet(f"{outs[1]}/clean/{table}.parquet")) == rows(clean)


def test_planted_records_are_quarantined_unless_they_only_warn(planted):
    _, manifest, _, evidence = planted
    found = {(r.table_name, r.record_id) for r in evidence[0] for m in manifest if r.check_id.startswith(m.expected_detection)}
    for defect in manifest:
        if defect.issue_type == "cost_outlier":
            assert not any(r.check_id.startswith("business.ceiling") for r in evidence[0])
        elif defect.issue_type == "artificial_overload":  # the overloaded delivery fails, not its order
            assert any(r.check_id == "business.artificial_overload" and r.table_name == "deliveries" for r in evidence[0])
        else:
            assert (defect.table_name, defect.record_id) in found
    assert {r.severity for r in evidence[0]} <= {"critical", "error"}


def test_clean_tables_can_be_checked_again(spark, planted):
    _, _, outs, _ = planted
    folder = f"{outs[0]}/clean"
    again = catalog.quarantine_run(spark, folder, f"{outs[0]}/again").collect()
    # Only references to quarantined parents can still fail.
    assert {r.check_id.rsplit(".", 1)[0] for r in again} <= {
        "integrity.fk.deliveries", "integrity.fk.route_events", "integrity.fk.transport_orders", "business", "integrity.fk.maintenance_log"}
