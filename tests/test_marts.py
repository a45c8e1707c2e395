"""The marts against independent SQL statements of the same results."""

import pytest

from wayline import catalog
from wayline.functions.columns import local_date
from wayline.plans import marts
from wayline.plans.jobs import StudyAnalysis

MARTS = ["delivery_performance", "delivery_financial", "route_daily", "customer_monthly",
         "vehicle_reliability"]


def test_delivery_marts_have_one_row_per_delivery(spark, sf001):
    from pyspark.sql import functions as F
    perf = catalog.delivery_performance(spark, sf001)
    n, distinct = perf.agg(F.count("*"), F.count_distinct("delivery_id")).first()
    assert n == distinct


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    a = catalog.route_daily(spark, sf0001)
    rows = sorted(map(tuple, a.collect()), key=repr)
    again = sorted(map(tuple, a.repartition(7).collect()), key=repr)
    assert rows == again


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_deliveries_and_events_are_sorted_no_more_than_needed(spark):
    deliveries = spark.range(9).selectExpr("id delivery_id", "'planned' delivery_status")
    events = spark.range(9).selectExpr("id event_id", "id delivery_id", "'traffic' event_type", "5 delay_minutes", "cast(1 as decimal(14,2)) extra_cost")
    assert plan_of(marts.clean_deliveries(deliveries)).count("Sort [") == 1
    assert "SortAggregate" not in plan_of(marts.event_totals(events))


def test_rows_that_share_a_delivery_id(spark):
    rows = [(1, "delivered", 5), (1, "delivered", 5), (1, "planned", 4), (2, "failed", None), (2, "delivered", None), (3, "planned", None), (3, "planned", None),
            (4, "delivered", None), (4, "delivered", 1), (5, "cancelled", 2), (None, "planned", 1)]
    found = marts.clean_deliveries(spark.createDataFrame(rows, "delivery_id long, delivery_status string, driver_id long")).collect()
    assert {tuple(r) for r in found} == {(1, "delivered", 5), (3, "planned", None), (5, "cancelled", 2), (None, "planned", 1)} and len(found) == 4


def test_local_days_do_not_depend_on_the_session(spark):
    times = spark.sql("""select explode(array(timestamp_ntz'2024-05-31 20:59:59.999999', timestamp_ntz'2024-05-31 21:00:00', timestamp_ntz'1965-02-28 22:30:00',
        timestamp_ntz'2024-03-10 02:30:00', null)) as t""")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = [str(r[0]) for r in times.select(local_date("t")).collect()]
            assert found == ["2024-05-31", "2024-06-01", "1965-03-01", "2024-03-10", "None"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
