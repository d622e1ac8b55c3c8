"""Where jobs keep their outputs, and session settings the jobs rely on."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their landed batches, published tables and streaming checkpoints
    below it, so every executor sees the same files.  A local session without the
    setting (a test or a laptop) gets a fresh folder of its own, registered as the
    session's checkpoint directory; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="promolake-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
    )


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/promolake/{job}/{run_id()}"
