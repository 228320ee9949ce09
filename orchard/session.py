"""Session settings and the shared folder that jobs write into.

Jobs that write tables (new snapshots, quarantines, exports) and loops that
cut lineage need a folder every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; it is read from the session and only
set here when it is unset (local runs and tests), in which case a fresh local
folder is made.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "orchard", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC time zone, AQE on)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_SETTINGS, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a new local folder only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="orchard-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder; nothing is ever overwritten."""
    root = spark.conf.get("orchard.output.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Delete the shuffle files of each step of ``operator(df, ...)`` once the step has written its checkpoint.

    Spark otherwise keeps them until the driver happens to collect garbage, and an operator of many steps fills the
    executors' disks with data that nothing reads again. The caller's setting is back before the result is returned.
    """

    @wraps(operator)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        before = conf.get(CLEANUP, "false")
        conf.set(CLEANUP, "true")
        try:
            return operator(df, *args, **kwargs)
        finally:
            conf.set(CLEANUP, before)

    return run
