"""Streaming aggregations over the run log.

Events can arrive days late and must not be dropped, so no watermarks are used. The state store holds
the seen IDs and one row per run; `snapfleet.session` configures RocksDB to keep that state off-heap.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.functions.text import first_matching_label
from snapfleet.functions.times import hour_start
from snapfleet.keys import RUN_KEY, SERVER_KEY
from snapfleet.operators.runs import is_event, event_time, with_backend
from snapfleet.plans.joins import not_among
from snapfleet.sources.fleet import SCHEMAS
from snapfleet.streaming.job import OutputTable, StreamJob

# An event is late if it is received more than this long after its event time.
MAX_DELAY = timedelta(hours=1)
# Maximum gap between consecutive retries in the same burst.
BURST_GAP = timedelta(seconds=60)
# Maximum run duration before an alert is raised.
RUN_DEADLINE = timedelta(minutes=30)

_HOURLY_KEY = ["backend", "job_mode", "hour_start"]
_RUN_TIMES_SCHEMA = "server_id bigint, run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz"


def _get_latest_per_run(rows: DataFrame) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in RUN_KEY))
    return (
        rows.groupBy(*RUN_KEY)
        .agg(F.max_by(values, "batch_id").alias("row"))
        .select(*RUN_KEY, "row.*")
    )


def _sum_by_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HOURLY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_copies", "n_bytes", "n_late"))
    )


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each server's bursts that overlap or are at most `BURST_GAP` apart.

    Bursts that start in the same minute always merge. Pre-aggregating them limits each window
    partition to one row per minute, regardless of how many retries a server logs.
    """

    def aggregate_bursts(df: DataFrame, *keys: Column) -> DataFrame:
        grouped = df.withColumn("group", F.struct(*keys)).groupBy(*SERVER_KEY, "group")
        return grouped.agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_retries").alias("n_retries"),
        ).drop("group")

    per_minute_df = aggregate_bursts(
        bursts, hour_start(F.col("first_at")), F.minute("first_at")
    )
    server_window = Window.partitionBy(*SERVER_KEY).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        server_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = per_minute_df.withColumn(
        "is_new", F.col("first_at") > max_previous_end + F.lit(BURST_GAP)
    )
    return aggregate_bursts(flagged_df, F.count_if("is_new").over(server_window))


class RunProgress(StreamJob):
    """Tracks the status of each run: `open` until its finish event, then `failed` or `done`."""

    output_mode = "update"
    outputs = {
        "status": OutputTable(
            f"""{_RUN_TIMES_SCHEMA}, n_copies bigint, n_retries bigint, n_failures bigint, n_bytes bigint,
            state string, batch_id bigint""",
            _get_latest_per_run,
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = stream.select(
            "log_id", *RUN_KEY, "event_kind", "logged_at", "n_bytes"
        )
        events_by_run = events_df.dropDuplicates(["log_id"]).groupBy(*RUN_KEY)
        return events_by_run.agg(
            F.min(event_time("start")).alias("started_at"),
            F.max(event_time("finish")).alias("finished_at"),
            F.count_if(is_event("copy")).alias("n_copies"),
            F.count_if(is_event("retry")).alias("n_retries"),
            F.count_if(is_event("failure")).alias("n_failures"),
            F.zeroifnull(F.sum(F.when(is_event("copy"), F.col("n_bytes")))).alias(
                "n_bytes"
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state = first_matching_label(
            "done", open=F.col("finished_at").isNull(), failed=F.col("n_failures") > 0
        )
        self.save(
            status=batch_df.withColumns(
                {"state": state, "batch_id": F.lit(batch_id).cast("bigint")}
            )
        )

    def result(self) -> DataFrame:
        return self.read("status").drop("batch_id")


class CopyThroughput(StreamJob):
    """Aggregates copy counts and bytes by hour, storage backend and job mode.

    Late events contribute only to `n_late`; their full rows are written to `late_events`.
    """

    outputs = {
        "hourly": OutputTable(
            """backend string, job_mode string, hour_start timestamp_ntz, n_copies bigint,
            n_bytes bigint, n_late bigint""",
            _sum_by_hour,
        ),
        "late_events": OutputTable(SCHEMAS["run_log"]),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_event("copy")).dropDuplicates(["log_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.cached(batch_df)
        is_late = F.col("received_at") > F.col("logged_at") + F.lit(MAX_DELAY)
        metrics_df = with_backend(self.fleet, batch_df).withColumns(
            {
                "hour_start": hour_start(F.col("logged_at")),
                "n_copies": (~is_late).cast("bigint"),
                "n_bytes": F.zeroifnull(F.when(~is_late, F.col("n_bytes"))),
                "n_late": is_late.cast("bigint"),
            }
        )
        self.save(hourly=_sum_by_hour(metrics_df), late_events=batch_df.where(is_late))

    def result(self) -> DataFrame:
        return self.read("hourly")


class RetryBursts(StreamJob):
    """Sessionizes each server's retries into bursts, which show when its storage was unreachable.

    A session window would require a watermark. Merging on read lets any late event bridge two stored bursts.
    """

    outputs = {
        "bursts": OutputTable(
            "server_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, n_retries bigint",
            merge_bursts,
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        retries_df = stream.where(is_event("retry")).select(
            "log_id", *SERVER_KEY, "logged_at"
        )
        return retries_df.dropDuplicates(["log_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        logged_at = F.col("logged_at")
        single_retry_bursts_df = batch_df.withColumns(
            {"first_at": logged_at, "last_at": logged_at, "n_retries": F.lit(1)}
        )
        self.save(bursts=merge_bursts(single_retry_bursts_df))

    def result(self) -> DataFrame:
        return self.read("bursts")


class StalledRuns(StreamJob):
    """Raises alerts for runs that exceed `RUN_DEADLINE`: `stalled` while unfinished, `slow` once finished.

    The current time is the maximum `logged_at` seen. A run can stall without emitting an event, so
    each batch rechecks the `watched` table, which holds only unfinished and slow runs.
    """

    output_mode = "update"
    outputs = {
        "watched": OutputTable(_RUN_TIMES_SCHEMA, replaces=True),
        "clock": OutputTable("latest_at timestamp_ntz", replaces=True),
        "alerts": OutputTable(f"{_RUN_TIMES_SCHEMA}, alert string", replaces=True),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(*RUN_KEY).agg(
            F.min(event_time("start")).alias("started_at"),
            F.min(event_time("finish")).alias("finished_at"),
            F.max("logged_at").alias("latest_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_df = self.cached(batch_df)
        deadline = F.col("started_at") + F.lit(RUN_DEADLINE)
        finished_at = F.col("finished_at")
        is_open_or_slow = deadline.isNotNull() & (
            finished_at.isNull() | (finished_at > deadline)
        )
        candidates_df = updated_df.where(is_open_or_slow).drop("latest_at")
        event_times_df = updated_df.select("latest_at").union(self.read("clock"))
        self.save(
            watched=candidates_df.unionByName(
                not_among(self.read("watched"), updated_df, RUN_KEY)
            ),
            clock=event_times_df.agg(F.max("latest_at").alias("latest_at")),
        )
        alert = first_matching_label(
            slow=finished_at.isNotNull(),
            stalled=self.saved("clock").scalar() > deadline,
        )
        self.save(
            alerts=self.saved("watched")
            .withColumn("alert", alert)
            .dropna(subset="alert")
        )

    def result(self) -> DataFrame:
        return self.read("alerts")
