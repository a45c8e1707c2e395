"""One export folder and everything derived from it, built lazily.

``Warehouse`` is the logistics layer's entry point: it reads the source
tables, cleans them and exposes the marts as DataFrames. Nothing is computed
until a result is written or collected, so a job that needs three marts plans
them together and Spark shares the common scans and exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wayline.functions.columns import LOCAL_ZONE
from wayline.plans import marts, rankings, summaries
from wayline.sources.maintenance import coerce_maintenance
from wayline.sources.tables import Sources


class Warehouse:
    def __init__(self, spark: SparkSession, sources: Sources | str, zone: str = LOCAL_ZONE):
        self.spark = spark
        self.sources = sources if isinstance(sources, Sources) else Sources(spark, sources)
        self.zone = zone

    def table(self, name: str) -> DataFrame:
        return self.sources[name]

    @cached_property
    def maintenance(self) -> DataFrame:
        """The maintenance log parsed into typed columns."""
        return coerce_maintenance(self.table("maintenance_log"))

    @cached_property
    def clean_deliveries(self) -> DataFrame:
        return marts.clean_deliveries(self.table("deliveries"))

    @cached_property
    def base(self) -> DataFrame:
        return marts.delivery_base(
            self.table("deliveries"), self.table("transport_orders"),
            self.table("vehicles"), self.table("route_events"),
        )

    @cached_property
    def delivery_performance(self) -> DataFrame:
        return marts.delivery_performance(self.base)

    @cached_property
    def delivery_financial(self) -> DataFrame:
        return marts.delivery_financial(self.base)

    @cached_property
    def joined(self) -> DataFrame:
        """delivery_performance joined to delivery_financial (all base columns)."""
        return marts.joined_marts(self.base)

    @cached_property
    def route_daily(self) -> DataFrame:
        return marts.route_daily(self.joined, self.zone)

    @cached_property
    def customer_monthly(self) -> DataFrame:
        return marts.customer_monthly(self.table("transport_orders"), self.base, self.zone)

    @cached_property
    def vehicle_reliability(self) -> DataFrame:
        return marts.vehicle_reliability(self.delivery_performance, self.maintenance, self.zone)

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)


MART_NAMES = (
    "delivery_performance", "delivery_financial", "route_daily", "customer_monthly",
    "vehicle_reliability",
)


class Analysis(Warehouse):
    """The marts plus the summaries, segments, dashboards and rankings."""

    def optional(self, name: str):
        return self.sources.get(name)

    @cached_property
    def events(self) -> DataFrame:
        return marts.unique_events(self.table("route_events"))

    @cached_property
    def delivery_features(self) -> DataFrame:
        from wayline.plans.features import delivery_features
        return delivery_features(self.joined, self.table("customer_accounts"),
                                 self.table("routes"), self.table("vehicles"), self.zone)

    @cached_property
    def vehicle_month_features(self) -> DataFrame:
        from wayline.plans.features import vehicle_month_features
        return vehicle_month_features(self.vehicle_reliability, self.table("vehicles"))

    @cached_property
    def baseline_kpis(self) -> DataFrame:
        return summaries.baseline_kpis(self.customer_monthly, self.delivery_performance,
                                       self.delivery_financial, self.vehicle_reliability)

    @cached_property
    def monthly_summary(self) -> DataFrame:
        return summaries.monthly_summary(self.route_daily)

    @cached_property
    def daily_summary(self) -> DataFrame:
        return summaries.daily_summary(self.route_daily)

    @cached_property
    def priority_summary(self) -> DataFrame:
        return summaries.priority_summary(self.joined)

    @cached_property
    def route_summary(self) -> DataFrame:
        return summaries.route_summary(self.base, self.table("routes"))

    def customer_summary_with(self, min_group_size: int = 30) -> DataFrame:
        return summaries.customer_summary(self.customer_monthly, self.delivery_performance,
                                          self.table("customer_accounts"), min_group_size)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return self.customer_summary_with(30)

    @cached_property
    def event_comparisons(self) -> DataFrame:
        return summaries.event_comparisons(self.joined)

    @cached_property
    def event_type_costs(self) -> DataFrame:
        return summaries.event_type_costs(self.events)

    @cached_property
    def profitability_segments(self) -> DataFrame:
        return summaries.profitability_segments(self.joined, self.table("customer_accounts"))

    @cached_property
    def vehicle_summary(self) -> DataFrame:
        return summaries.vehicle_summary(self.vehicle_reliability, self.table("vehicles"),
                                         self.optional("export_batches"))

    @cached_property
    def vehicle_type_summary(self) -> DataFrame:
        return summaries.vehicle_type_summary(self.vehicle_summary)

    @cached_property
    def vehicle_age_summary(self) -> DataFrame:
        return summaries.vehicle_age_summary(self.vehicle_summary)

    @cached_property
    def profit_histogram(self) -> DataFrame:
        return summaries.profit_histogram(self.delivery_financial)

    @cached_property
    def executive_overview(self) -> DataFrame:
        return summaries.executive_overview(self.joined)

    @cached_property
    def route_priority_reliability(self) -> DataFrame:
        return summaries.route_priority_reliability(self.delivery_performance)

    @cached_property
    def customer_route_profitability(self) -> DataFrame:
        return summaries.customer_route_profitability(self.delivery_financial)

    @cached_property
    def fleet_reliability(self) -> DataFrame:
        return summaries.fleet_reliability(self.vehicle_reliability, self.table("vehicles"))

    @cached_property
    def kpi_guardrails(self) -> DataFrame:
        return summaries.kpi_guardrails(self.delivery_performance, self.joined,
                                        self.delivery_financial, self.vehicle_reliability)

    @cached_property
    def route_rankings(self) -> DataFrame:
        return rankings.route_rankings(self.route_summary)

    @cached_property
    def customer_watchlists(self) -> DataFrame:
        return rankings.customer_watchlists(self.customer_summary)

    @cached_property
    def vehicle_rankings(self) -> DataFrame:
        return rankings.vehicle_rankings(self.vehicle_summary)

    @cached_property
    def route_daily_approx(self) -> DataFrame:
        return marts.route_daily_approx(self.joined, self.zone)


# Summary tables the analysis job writes, in writing order.
SUMMARY_NAMES = (
    "baseline_kpis", "monthly_summary", "daily_summary", "priority_summary", "route_summary",
    "customer_summary", "event_comparisons", "event_type_costs", "profitability_segments",
    "vehicle_summary", "vehicle_type_summary", "vehicle_age_summary", "profit_histogram",
    "route_rankings", "customer_watchlists", "vehicle_rankings",
)
