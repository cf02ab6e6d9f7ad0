"""Audited runs: a start row, the work, then a success or fail row.

The run's log lines are gathered from the `closingbell` loggers while it
runs and stored on the outcome row with every access key masked. A failure
is recorded and then raised again.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
import traceback

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.runs import SECRET_PATTERN, SECRET_REPLACEMENT
from closingbell.schemas import RUN_EVENT_KEYS, RUN_EVENTS
from closingbell.sinks import load
from closingbell.sinks.store import TableStore
from closingbell.plans import jobs

DEFAULT_PIPELINE = "market_daily"
DEFAULT_CONFIG = {"log_folder_path": "./etl/logs"}


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class _Collect(logging.Handler):
    def __init__(self):
        super().__init__(logging.INFO)
        self.lines: list[str] = []
        self.setFormatter(logging.Formatter("[%(asctime)s: %(levelname)s: %(message)s]"))

    def emit(self, record):
        self.lines.append(self.format(record))


def mask_secrets(text: str) -> str:
    return re.sub(SECRET_PATTERN, SECRET_REPLACEMENT, text)


def next_run_id(store: TableStore, pipeline: str) -> int:
    if not store.exists(jobs.RUN_HISTORY):
        return 1
    last = store.read(jobs.RUN_HISTORY).where(F.col("pipeline_name") == pipeline) \
        .agg(F.max("run_id")).first()[0]
    return (last or 0) + 1


def record_event(store: TableStore, pipeline: str, run_id: int, status: str, config: dict,
                 logs: str | None, at: dt.datetime) -> None:
    row = [(pipeline, run_id, at, status, json.dumps(config), logs)]
    events = store.spark.createDataFrame(row, RUN_EVENTS)
    load.append_run_events(store, jobs.RUN_HISTORY, events, RUN_EVENT_KEYS)


def run_audited(store: TableStore, fx_responses: DataFrame, eod_responses: DataFrame,
                pipeline: str = DEFAULT_PIPELINE, config: dict | None = None,
                clock=utc_now) -> DataFrame:
    """Record a start row, run the raw ingest and the serving refresh, then
    record the outcome. Returns the two rows this run appended."""
    config = dict(DEFAULT_CONFIG if config is None else config)
    run_id = next_run_id(store, pipeline)
    started = clock()
    record_event(store, pipeline, run_id, "start", config, None, started)
    handler = _Collect()
    logger = logging.getLogger("closingbell")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    failure = None
    try:
        jobs.log.info("starting raw ingest")
        jobs.ingest_raw(store, fx_responses, eod_responses)
        jobs.log.info("refreshing serving tables")
        jobs.refresh_serving(store)
        jobs.log.info("run finished")
    except Exception as exc:  # recorded below, then raised again
        failure = exc
        handler.lines.append(traceback.format_exc())
    finally:
        logger.removeHandler(handler)
        logger.setLevel(previous_level)
    ended = max(clock(), started)
    logs = mask_secrets("\n".join(handler.lines))
    record_event(store, pipeline, run_id, "fail" if failure else "success", config, logs, ended)
    if failure is not None:
        raise failure
    return store.read(jobs.RUN_HISTORY).where(
        (F.col("pipeline_name") == pipeline) & (F.col("run_id") == run_id))
