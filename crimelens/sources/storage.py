"""Where jobs keep the tables they write when the caller gives no location.

Jobs that must store something (curated tables, quarantine tables, streaming
progress) write under the session's shared checkpoint folder, the setting
``spark.checkpoint.dir``, which on a cluster names storage every executor can
reach. The library never chooses a machine-local folder itself.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a single-machine session (``local`` master) gets a
    fresh private folder, registered as its checkpoint folder so later calls
    reuse it; any other session is refused, since a folder on one machine is
    not reachable from the executors of a cluster.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crimelens-"))
        value = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not value:
        raise RuntimeError(
            f"no shared folder configured: set {CHECKPOINT_DIR_KEY} to storage all executors can reach"
        )
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job`` run over the tables at ``source``, stable across reruns.

    Reruns over the same source reuse the folder (and replace what they wrote
    there); different sources never share one.
    """
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", source.rstrip("/").rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{shared_dir(spark)}/crimelens/{job}/{tag}-{digest}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared folder, where no other run writes, and read back.

    Later steps then reread files instead of computing again what came before.
    """
    path = f"{shared_dir(df.sparkSession)}/crimelens/steps/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
