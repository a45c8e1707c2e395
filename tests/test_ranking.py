"""Rankings: order is total and independent of input order."""

from wayline.operators.ranking import number_sorted, rank_with_min_sample


def test_floor_and_ties_give_the_same_answer_for_any_order(spark):
    rows = [(3, 4, 0.1), (1, 10, 0.2), (2, 10, 0.2), (4, 50, None)]
    schema = "route_id long, deliveries_count long, metric double"
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        frame = spark.createDataFrame(order, schema).repartition(3)
        out = rank_with_min_sample(frame, "metric", top_n=2, ascending=True, min_group_size=5)
        assert [tuple(r) for r in out.orderBy("rank").collect()] == [(1, 1, 10, 0.2), (2, 2, 10, 0.2)]


def test_null_measure_sorts_last_in_both_directions(spark):
    frame = spark.createDataFrame([(1, 5, None), (2, 5, 1.0), (3, 5, 2.0)],
                                  "id long, deliveries_count long, m double")
    up = rank_with_min_sample(frame, "m", top_n=3, ascending=True).orderBy("rank").collect()
    down = rank_with_min_sample(frame, "m", top_n=3, ascending=False).orderBy("rank").collect()
    assert [r.id for r in up] == [2, 3, 1]
    assert [r.id for r in down] == [3, 2, 1]


def test_unlimited_numbering_is_dense_across_partitions(spark):
    frame = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS v").repartition(5)
    out = number_sorted(frame.orderBy("v")).collect()
    assert sorted(r["rank"] for r in out) == list(range(1, 1001))
    assert all(r["rank"] == r["v"] + 1 for r in out)


def test_unlimited_numbering_keeps_wide_rows_when_few_columns_are_read(spark):
    wide = spark.range(0, 400_000, 1, 16).selectExpr(
        "id", "(id * 7919) % 400000 AS v", "repeat(sha2(cast(id AS string), 256), 3) AS payload")
    out = number_sorted(wide.orderBy("v")).selectExpr("id", "v", "rank", "length(payload) AS n")
    row = out.selectExpr("count(*)", "count(DISTINCT id)", "sum(CASE WHEN rank = v + 1 THEN 0 ELSE 1 END)", "min(n)").first()
    assert tuple(row) == (400_000, 400_000, 0, 192)
