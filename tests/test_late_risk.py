"""Late-arrival scores: ranking and calibration on later deliveries, and what may not influence them."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wayline import catalog
from wayline.plans.late_risk import late_risk_scores
from wayline.plans.warehouse import Warehouse

CUT = datetime(2024, 10, 1)


def test_scores_rank_later_deliveries_and_are_calibrated(spark, sf001):
    found = catalog.late_risk_scores(spark, sf001).toPandas()
    planned = Warehouse(spark, sf001).delivery_performance.where(F.col("planned_departure_at") >= F.lit(CUT - timedelta(hours=3)))
    assert len(found) == found.delivery_id.nunique() == planned.count()
    assert found.late_probability.between(0, 1).all()
    known = found.dropna(subset=["is_late"])
    ranks, late = known.late_probability.rank(), known.is_late == 1
    pairs = (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / late.sum() / (~late).sum()
    assert pairs >= 0.75
    assert known.late_probability.mean() == pytest.approx(known.is_late.mean(), abs=0.05)


def test_what_happens_to_a_scored_delivery_changes_no_score(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    performance, routes = wh.delivery_performance, wh.table("routes")
    later = F.col("planned_departure_at") >= F.lit(CUT - timedelta(hours=3))
    early = F.lit(datetime(2024, 1, 1)).cast("timestamp_ntz")
    altered = performance.withColumns({
        "actual_delivery_at": F.when(later, early).otherwise(F.col("actual_delivery_at")), "is_on_time": F.when(later, False).otherwise(F.col("is_on_time")),
        "delivery_status": F.when(later, "delivered").otherwise(F.col("delivery_status")), "distance_actual_km": F.lit(1).cast("decimal(10,2)")})
    before, after = ({r.delivery_id: r.late_probability for r in late_risk_scores(p, routes, CUT).collect()} for p in (performance, altered))
    assert before and before == pytest.approx(after)


def test_few_or_no_past_deliveries_and_unknown_routes(spark):
    def scores(past):
        rows = [(i, 1, "standard", CUT - timedelta(days=9), CUT - timedelta(days=8), CUT - timedelta(days=7), not late) for i, late in enumerate(past)]
        rows += [(100, 1, "express", CUT, CUT + timedelta(days=1), None, None), (101, 77, None, CUT, CUT, None, None)]
        performance = spark.createDataFrame(rows, "delivery_id long, route_id long, priority string, planned_departure_at timestamp_ntz, "
                                                  "promised_delivery_at timestamp_ntz, actual_delivery_at timestamp_ntz, is_on_time boolean")
        routes = spark.createDataFrame([(1, 10.0), (1, 12.0)], "route_id long, standard_transit_hours double")
        return {r.delivery_id: (r.late_probability, r.is_late) for r in late_risk_scores(performance, routes, CUT).collect()}

    assert scores([]) == {100: (0.5, None), 101: (0.5, None)}
    found = scores([True, False, False, False])
    assert found == {100: (pytest.approx(0.25), None), 101: (pytest.approx(0.25), None)}
