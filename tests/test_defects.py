"""Planted defects: originals unchanged, every defect found by the rules."""

from wayline.plans import defects
from wayline.sources.tables import Sources


def test_every_planted_defect_is_detected(spark, sf0001, tmp_path):
    sources = Sources(spark, sf0001)
    before = {t: sources[t].count() for t in ("routes", "transport_orders")}
    tables, manifest = defects.plant(spark, sources)
    rows = manifest.collect()
    assert len(rows) == 7
    assert len({(r.table_name, r.record_id) for r in rows}) == 7
    folder = str(tmp_path / "edited")
    defects.write_copies(tables, folder)
    found = {r.issue_type: r.detected for r in defects.recall(spark, folder, manifest).collect()}
    assert all(found.values()), found
    again = Sources(spark, sf0001)
    assert {t: again[t].count() for t in before} == before
    assert spark.read.parquet(f"{folder}/routes.parquet").count() == before["routes"] + 1


def test_planting_is_deterministic(spark, sf0001):
    a = defects.plant(spark, Sources(spark, sf0001), seed=7)[1].collect()
    b = defects.plant(spark, Sources(spark, sf0001), seed=7)[1].collect()
    assert a == b
