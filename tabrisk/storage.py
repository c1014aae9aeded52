"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Every job output (saved models, CSV exports, quarantine and scored tables,
stream checkpoints) goes below ``spark.checkpoint.dir``, which a cluster points
at shared storage.  Each write goes to a fresh version folder, so no earlier
output is ever deleted; a small append-only registry table records the
versions, and readers take the newest.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROOT = "tabrisk"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a private folder is created and
    given to the context, so a laptop session works out of the box; on a cluster the setting is
    required because a machine-local folder would not survive a lost executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="tabrisk-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's durable outputs, below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), _ROOT, *parts])


def new_version(spark: SparkSession, *parts: str) -> str:
    """A fresh, never used folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return job_folder(spark, *parts, f"v{stamp}-{uuid.uuid4().hex[:8]}")


def fingerprint(text: str) -> str:
    """Short stable name for an input location, used to key the registry."""
    import hashlib

    return hashlib.sha1(text.encode()).hexdigest()[:12]


def register(spark: SparkSession, kind: str, key: str, path: str) -> None:
    """Append one row (kind, key, path, time) to the registry table."""
    row = spark.createDataFrame(
        [(kind, key, path, _dt.datetime.now(_dt.timezone.utc))],
        "kind string, key string, path string, created_at timestamp")
    row.write.mode("append").parquet(job_folder(spark, "registry"))


def latest(spark: SparkSession, kind: str, key: str) -> str | None:
    """Path of the newest registered output of (kind, key), or None."""
    try:
        reg: DataFrame = spark.read.parquet(job_folder(spark, "registry"))
    except Exception as err:  # the registry does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    rows = (reg.where((F.col("kind") == kind) & (F.col("key") == key))
            .orderBy(F.desc("created_at"), F.desc("path")).limit(1).collect())
    return rows[0]["path"] if rows else None


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Lineage is cut as by a checkpoint, and the planner knows the table's size."""
    path = new_version(df.sparkSession, "scratch", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
