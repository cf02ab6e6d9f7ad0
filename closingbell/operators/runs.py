"""Run history analytics: one row per event (start, success or fail).

A run is a (pipeline_name, run_id). Every report first reduces events to one
row per run with a grouped aggregate, then to the level it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SUCCESS, FAIL = "start", "success", "fail"


def per_run(events: DataFrame) -> DataFrame:
    """One row per run with what its events say."""
    st = F.col("status")
    ts = F.col("timestamp")
    return events.groupBy("pipeline_name", "run_id").agg(
        F.count(F.when(st == START, 1)).alias("starts"),
        F.min(F.when(st == START, ts)).alias("first_start"),
        F.max(F.when(st == START, ts)).alias("last_start"),
        F.max((st == SUCCESS).cast("int")).alias("has_success"),
        F.max((st == FAIL).cast("int")).alias("has_fail"),
        # Latest outcome row; a fail outranks a success at the same time.
        F.max(F.when(st.isin(SUCCESS, FAIL), F.struct(ts.alias("t"), (st == FAIL).alias("f"))))
        .alias("end"),
        F.max(ts).alias("last_event_at"),
    )


def next_run_ids(events: DataFrame, also: list[str] | tuple = ()) -> DataFrame:
    """Next run number per pipeline: largest run id plus one, or one for a
    pipeline without rows. `also` adds names that may have no history."""
    spark = events.sparkSession
    known = events.groupBy("pipeline_name").agg(F.max("run_id").alias("last_id"))
    if also:
        extra = spark.createDataFrame([(n,) for n in also], "pipeline_name string")
        names = events.select("pipeline_name").union(extra).distinct()
    else:
        names = events.select("pipeline_name").distinct()
    return names.join(known, "pipeline_name", "left").select(
        "pipeline_name", (F.coalesce(F.col("last_id"), F.lit(0)) + 1).cast("int").alias("next_run_id"))


def run_history_summary(events: DataFrame) -> DataFrame:
    """Per pipeline: runs, succeeded, failed, never finished, first and last start."""
    runs = per_run(events)
    done = (F.col("has_success") == 1) | (F.col("has_fail") == 1)
    return runs.groupBy("pipeline_name").agg(
        F.count("*").alias("runs"),
        F.count(F.when(F.col("has_success") == 1, 1)).alias("succeeded"),
        F.count(F.when(F.col("has_fail") == 1, 1)).alias("failed"),
        F.count(F.when((F.col("starts") > 0) & ~done, 1)).alias("unfinished"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"))


def _last_line(text) -> F.Column:
    trimmed = lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    lines = F.filter(F.split(text, "\n"), lambda s: trimmed(s) != "")
    return F.when(F.size(lines) > 0, trimmed(F.element_at(lines, -1)))


def failed_runs(events: DataFrame) -> DataFrame:
    """Every fail event with its time and the last non-blank line of its log."""
    return events.where(F.col("status") == FAIL).select(
        "pipeline_name", "run_id", F.col("timestamp").alias("failed_at"),
        _last_line(F.col("logs")).alias("error_line"))


def unfinished_runs(events: DataFrame) -> DataFrame:
    """Runs with a start event and no outcome event."""
    runs = per_run(events)
    return runs.where((F.col("starts") > 0) & (F.col("has_success") == 0) & (F.col("has_fail") == 0)) \
        .select("pipeline_name", "run_id", F.col("first_start").alias("started_at"))


def run_durations(events: DataFrame) -> DataFrame:
    """Wall time of finished runs from the earliest start to the latest outcome."""
    runs = per_run(events).where((F.col("starts") > 0) & F.col("end").isNotNull())
    started, ended = F.col("first_start"), F.col("end.t")
    return runs.select(
        "pipeline_name", "run_id",
        started.alias("started_at"), ended.alias("ended_at"),
        F.when(F.col("end.f"), F.lit(FAIL)).otherwise(F.lit(SUCCESS)).alias("status"),
        ((F.unix_micros(ended) - F.unix_micros(started)) / F.lit(1_000_000.0)).alias("duration_seconds"))


def duplicate_run_ids(events: DataFrame) -> DataFrame:
    """Run ids started two or more times within one pipeline."""
    runs = per_run(events).where(F.col("starts") >= 2)
    return runs.select("pipeline_name", "run_id", F.col("starts").cast("long"),
                       "first_start", "last_start")


def last_success_per_job(events: DataFrame) -> DataFrame:
    """Each pipeline's latest success event and its run id (the larger on a
    tie); nulls for a pipeline that never succeeded."""
    names = events.select("pipeline_name").distinct()
    wins = events.where(F.col("status") == SUCCESS).groupBy("pipeline_name").agg(
        F.max(F.struct("timestamp", "run_id")).alias("w"))
    return names.join(wins, "pipeline_name", "left").select(
        "pipeline_name", F.col("w.run_id").alias("run_id"), F.col("w.timestamp").alias("last_success_at"))


# Query-string parameter carrying a feed access key, and what replaces its value.
SECRET_PATTERN = r"""access_key=[^&\s'"]*"""
SECRET_REPLACEMENT = "access_key=***"


def redact_secrets(text) -> F.Column:
    """Replace the value of every access_key= parameter with ***."""
    return F.regexp_replace(text, SECRET_PATTERN, SECRET_REPLACEMENT)


def redact_run_log_secrets(events: DataFrame) -> DataFrame:
    """The run history with every access key in logs and config masked."""
    return events.withColumns({"logs": redact_secrets(F.col("logs")),
                               "config": redact_secrets(F.col("config"))})


def run_incidents(events: DataFrame) -> DataFrame:
    """Stretches in which every finished run of a pipeline failed, with the last
    success before, the first one after, and the different errors in between.

    At equal times a failure counts as earlier than a success. Neighbouring
    successes are looked up within a month, then among one row for each month,
    so that no task holds the whole history of a busy pipeline.
    """
    ended = events.where(F.col("status").isin(SUCCESS, FAIL)).select(
        "pipeline_name", "status", "timestamp", F.trunc("timestamp", "month").alias("month"),
        F.when(F.col("status") == SUCCESS, F.col("timestamp")).alias("won_at"),
        redact_secrets(_last_line(F.col("logs"))).alias("error"))
    moment = F.unix_micros("timestamp")
    same_month = Window.partitionBy("pipeline_name", "month")
    near = ended.withColumns({
        "before": F.max("won_at").over(same_month.orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)),
        "after": F.min("won_at").over(same_month.orderBy(-moment).rangeBetween(Window.unboundedPreceding, 0)),
    }).where(F.col("status") == FAIL)
    months = Window.partitionBy("name").orderBy("of")
    others = ended.groupBy(F.col("pipeline_name").alias("name"), F.col("month").alias("of")).agg(
        F.min("won_at").alias("first"), F.max("won_at").alias("last")).select(
        "name", "of",
        F.last("last", True).over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.last("first", True).over(Window.partitionBy("name").orderBy(F.desc("of")).rowsBetween(
            Window.unboundedPreceding, -1)).alias("later"))
    fails = near.join(others, F.col("pipeline_name").eqNullSafe(F.col("name")) & (F.col("month") == F.col("of")))
    return fails.groupBy("pipeline_name", F.coalesce("before", "earlier").alias("last_success_at")).agg(
        F.min("timestamp").alias("started_at"), F.min(F.coalesce("after", "later")).alias("resolved_at"),
        F.count("*").alias("failures"), F.sort_array(F.collect_set("error")).alias("errors")).select(
        "pipeline_name", "started_at", "last_success_at", "resolved_at", "failures", "errors")
