"""Session settings and the shared work folder for staged writes.

Jobs that must cut lineage or stage a write use the folder the cluster names
in `spark.checkpoint.dir`, which must be shared storage visible to every
executor. Only when a session has none (a local session in tests or on a
laptop) does `work_dir` create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every closingbell session should carry: UTC so that dates and
# timestamps do not shift, adaptive execution for skew and partition sizing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM never compiles longer methods; Spark then runs the steps apart.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "closingbell",
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only when
    the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="closingbell-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the work folder for one run."""
    root = work_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
