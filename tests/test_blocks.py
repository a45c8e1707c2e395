import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wayline.operators.blocks import complete_blocks, packed
from wayline.operators.models import Design, block_reader, fit_glm, levels_of, pack, prepare
from wayline.plans.hypotheses import Studies


def test_packed_rows_are_few_and_give_the_sums_of_the_dense_matrix(spark):
    rng = np.random.default_rng(3)
    n = 5_000
    data = pd.DataFrame({"y": rng.normal(size=n), "x": rng.normal(size=n), "a": rng.choice(list("pqr"), n), "b": rng.choice(list("uvwx"), n),
                         "g": rng.integers(1, 6, n)})
    design = Design("y", ["x"], ["a", "b"])
    rows = prepare(spark.createDataFrame(data), Design("y", ["x", "g"], ["a", "b"])).withColumn("g", F.col("g").cast("bigint"))
    blocks = pack(rows.coalesce(1), design, "g").persist()
    lv = levels_of(blocks, design.categorical)
    assert lv == {"a": list("pqr"), "b": list("uvwx")}
    found = list(block_reader(design, lv)(blocks.toPandas()))
    assert len(found) < 20 and sum(b.rows for b in found) == n

    def dense(block):
        """The block's matrix, one unit vector at a time."""
        return np.column_stack([block.times(unit) for unit in np.eye(block.size)])

    whole = np.column_stack([np.ones(n), data.x, *(data.a == v for v in "qr"), *(data.b == v for v in "vwx")]).astype(float)
    assert np.vstack([dense(b) for b in found]) == pytest.approx(whole)
    for block in found:
        x, weight = dense(block), rng.uniform(size=block.rows)
        assert block.products(weight) == pytest.approx(x.T @ (x * weight[:, None]))
        assert block.totals(weight) == pytest.approx(x.T @ weight)
        form = whole.T @ whole
        assert block.forms(form) == pytest.approx(np.einsum("ij,jk,ik->i", x, form, x))
        own = rng.normal(size=(len(block.groups), block.size))
        assert block.times_own(own) == pytest.approx((x * own[block.places]).sum(axis=1))
        assert block.group_totals(weight) == pytest.approx(np.array([x[block.places == i].T @ weight[block.places == i] for i in range(len(own))]))
    blocks.unpersist()


def test_models_take_their_complete_rows_from_rows_packed_once(spark):
    rng = np.random.default_rng(5)
    n = 4_000
    data = pd.DataFrame({"y": rng.normal(size=n), "x": rng.normal(size=n), "z": rng.normal(size=n), "a": rng.choice(list("pqr"), n), "b": rng.choice(list("uvw"), n)})
    frame = spark.createDataFrame(data).withColumns({
        "x": F.when(F.col("x") < 1.5, F.col("x")), "z": F.when(F.col("z") < 1.5, F.col("z")), "b": F.when(F.col("b") != "v", F.col("b")),
        "a": F.when(F.col("z") > 0, F.lit("s")).otherwise(F.col("a"))})
    blocks = packed(frame, ["x", "y", "z"], ["a", "b"])
    design = Design("y", ["x"], ["b", "a"])
    chosen = complete_blocks(blocks, [1, 0], [1, 0], {2: (-1.0, 0.0)})
    # The level s of a has no row left.
    assert levels_of(chosen, ["b", "a"]) == {"b": ["u", "w"], "a": list("pqr")}
    found, expected = fit_glm(frame, design, blocks=chosen), fit_glm(frame.where("z between -1 and 0"), design)
    assert found.n == expected.n and found.terms == expected.terms
    assert found.beta == pytest.approx(expected.beta) and found.std_error == pytest.approx(expected.std_error)
    assert complete_blocks(blocks, [1], [], {2: (5.0, 6.0)}).count() == 0


def test_studies_read_the_deliveries_once_for_all_models(spark):
    studies = Studies(spark, spark.createDataFrame([], """delivery_status string, priority string, loading_delay_minutes bigint, is_late int, is_loss_making int,
        financial_data_complete boolean, delivery_profit decimal(18,2), operational_overload int, distance_planned_1000km double, has_loading_delay int,
        has_traffic int, has_weather int, has_breakdown int, has_route_deviation int, route_id bigint, vehicle_type string, calendar_month string,
        cargo_type string, customer_segment string"""), None)
    assert studies.packed is studies.packed
    assert studies.fit("H1", Design("is_late", ["has_loading_delay"], ["route_id"]), "binomial") is None
