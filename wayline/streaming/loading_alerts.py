"""Alerts for deliveries whose loading takes too long, raised while route events arrive.

Repeated events are dropped by their id and delays are added up per delivery, for many deliveries at once. Both are kept as the stream's state without a time limit, so that an event
counts however late it comes. Each alert is written once, also if the job is stopped and started again with the same folder. On a cluster with many open
deliveries, let Spark keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT_SCHEMA = ("delivery_id bigint, loading_events bigint, loading_minutes bigint, first_event_at timestamp_ntz, "
                "last_event_at timestamp_ntz, alert_level string")
_TOTALS = "delivery_id bigint, events bigint, minutes bigint, first_us bigint, last_us bigint"  # times in microseconds since 1970
_STATE = "totals binary"
_ROWS = "delivery_id bigint, loading_events bigint, loading_minutes bigint, first_us bigint, last_us bigint, alert_level string"
#: Groups of deliveries whose totals are kept and added up together, since a call of Python for each delivery takes longer than its sums. A stream that is
#: started again needs the same number.
GROUPS = 1_024
_COMBINED = {"events": "sum", "minutes": "sum", "first_us": "min", "last_us": "max", "raised": "max"}


def _part_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals per delivery within each batch of rows, so that one busy delivery sends few rows to its task."""
    for rows in batches:
        yield rows.groupby("delivery_id", as_index=False).agg(
            events=("minutes", "size"), minutes=("minutes", "sum"), first_us=("at_us", "min"), last_us=("at_us", "max"))


def alerts(events: DataFrame, warning: int = 60, escalation: int = 180) -> DataFrame:
    """A stream of alerts from a stream of route events.

    A delivery has a row whenever its total changes and has reached ``warning`` minutes. Of its rows the one with most events holds. If negative delays
    take an alerted delivery below the limit again, it gets a row without a level.
    """
    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(parts).assign(raised=0)[["delivery_id", *_COMBINED]]
        known = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, new.shape[1])
        totals = pd.concat([pd.DataFrame(known, columns=new.columns), new]).groupby("delivery_id", as_index=False).agg(_COMBINED)
        reached = totals.minutes >= warning
        totals["raised"] |= reached.astype("int64")
        state.update((totals.to_numpy(np.int64).tobytes(),))
        level = pd.Series(np.where(totals.minutes >= escalation, "escalation", "warning"), dtype="object").where(reached, None)
        rows = totals.assign(alert_level=level)[(totals.raised == 1) & totals.delivery_id.isin(new.delivery_id)]
        if len(rows):
            yield rows.drop(columns="raised").rename(columns={"events": "loading_events", "minutes": "loading_minutes"})

    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    loading = events.where("event_type = 'loading_delay' and delivery_id is not null").select(
        "event_id", F.col("delivery_id").cast("bigint"), F.coalesce(F.col("delay_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.timestamp_diff("MICROSECOND", epoch, "event_at").alias("at_us"))
    totals = loading.dropDuplicates(["event_id"]).select("delivery_id", "minutes", "at_us").mapInPandas(_part_totals, _TOTALS)
    grouped = totals.withColumn("group", F.pmod(F.xxhash64("delivery_id"), F.lit(GROUPS))).groupBy("group")
    rows = grouped.applyInPandasWithState(follow, _ROWS, _STATE, "append", GroupStateTimeout.NoTimeout)

    def moment(us: str) -> Column:
        return epoch + F.make_dt_interval(secs=(F.col(us) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))

    return rows.select("delivery_id", "loading_events", "loading_minutes", moment("first_us").alias("first_event_at"),
                       moment("last_us").alias("last_event_at"), "alert_level")


def start(spark: SparkSession, source: str, out: str, warning: int = 60, escalation: int = 180, files_per_batch: int = 1000,
          **trigger) -> StreamingQuery:
    """Follow the Parquet files of ``source``, a folder or one file, and write alerts below ``out``.

    Starting again with the same ``out`` goes on after the last finished batch; keep both limits then. ``trigger`` is passed to Spark, such as
    ``processingTime="1 minute"``. By default all files present are read and the stream ends.
    """
    out = out.rstrip("/")
    stored = spark.read.parquet(source).schema
    parent, _, name = source.rstrip("/").rpartition("/")
    pattern = f"{parent}/{{{name}}}"  # Spark streams a single file only if it is named by a pattern
    events = spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    return (alerts(events, warning, escalation).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", f"{out}/progress").trigger(**(trigger or {"availableNow": True})).start(f"{out}/alerts"))


def standing_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold by now, one row per delivery."""
    written = spark.read.schema(ALERT_SCHEMA).parquet(f"{out.rstrip('/')}/alerts")
    latest = written.groupBy("delivery_id").agg(F.max_by(F.struct(*written.columns), "loading_events").alias("latest"))
    return latest.select("latest.*").where("alert_level is not null")
