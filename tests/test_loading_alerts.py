"""Loading alerts from a stream whose files arrive in parts, out of order and repeatedly."""

from datetime import datetime, timedelta

from wayline import catalog
from wayline.streaming.loading_alerts import GROUPS, standing_alerts, start

SCHEMA = "event_id long, delivery_id long, event_type string, event_at timestamp_ntz, delay_minutes int"
NOON = datetime(2024, 5, 1, 12)


def event(number, delivery, minutes, hour=0, kind="loading_delay"):
    return number, delivery, kind, NOON + timedelta(hours=hour, microseconds=number), minutes


def alerts(spark, out):
    return {r.delivery_id: tuple(r)[1:] for r in standing_alerts(spark, str(out)).collect()}


def arrive(spark, source, out, rows):
    """Add one file and run the stream until it is read."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    start(spark, source, str(out), files_per_batch=1).awaitTermination()


def test_alerts_rise_with_late_and_repeated_events(spark, tmp_path):
    source, out = str(tmp_path / "events"), tmp_path / "out"
    arrive(spark, source, out, [event(1, 7, 59), event(2, 8, 60), event(3, 9, 500, kind="traffic"), event(2, 8, 60)])
    assert alerts(spark, out) == {8: (1, 60, event(2, 8, 0)[3], event(2, 8, 0)[3], "warning")}
    arrive(spark, source, out, [event(2, 8, 60), event(4, 7, 121, hour=-9000), event(5, 8, 119, hour=3)])
    assert alerts(spark, out) == {7: (2, 180, event(4, 7, 0, -9000)[3], event(1, 7, 0)[3], "escalation"),
                                  8: (2, 179, event(2, 8, 0)[3], event(5, 8, 0, 3)[3], "warning")}
    arrive(spark, source, out, [event(6, 8, -150)])
    assert set(alerts(spark, out)) == {7}
    before = alerts(spark, out)
    start(spark, source, str(out)).awaitTermination()  # nothing new
    assert alerts(spark, out) == before


def test_alerts_of_an_export_equal_sums_over_its_events(spark, data_root):
    folder = f"{data_root}/odd"
    events = {r.event_id: r for r in spark.read.parquet(f"{folder}/route_events.parquet").collect() if r.event_type == "loading_delay"}
    deliveries = {}
    for r in events.values():
        deliveries.setdefault(r.delivery_id, []).append(r)
    expected = {}
    for delivery, rows in deliveries.items():
        minutes, times = sum(r.delay_minutes for r in rows), [r.event_at for r in rows]
        if minutes >= 60:
            expected[delivery] = (len(rows), minutes, min(times), max(times), "escalation" if minutes >= 180 else "warning")
    found = {r.delivery_id: tuple(r)[1:] for r in catalog.loading_alerts(spark, folder).collect()}
    assert found == expected and found


def test_many_deliveries_share_one_state(spark, tmp_path):
    source, out, count = str(tmp_path / "events"), str(tmp_path / "out"), 3 * GROUPS
    events = spark.range(count).selectExpr("id event_id", "id delivery_id", "'loading_delay' event_type", "timestamp_ntz'2024-05-01 12:00:00' event_at",
                                           "cast(30 + id % 60 as int) delay_minutes")
    events.write.parquet(source)
    query = start(spark, source, out)
    query.awaitTermination()
    kept = {state["operatorName"]: state["numRowsTotal"] for state in query.lastProgress["stateOperators"]}
    assert kept["applyInPandasWithState"] <= GROUPS
    assert {r.delivery_id: r.loading_minutes for r in standing_alerts(spark, out).collect()} == {i: 30 + i % 60 for i in range(count) if i % 60 >= 30}
