"""Summaries against independent SQL statements of the same results."""

import pytest
from compare import compare

from wayline import catalog
from wayline.plans.sql_checks import load_sql

SQL_CHECKED = ["event_type_costs", "customer_route_profitability", "route_priority_reliability"]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert compare(getattr(catalog, name)(spark, folder), folder, load_sql(name)) == []
