"""Session-level helpers: where jobs may write intermediate and result tables.

Jobs that store tables (sinks, incremental loads, checkpoints) write below the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that folder is
shared storage every executor can reach; a job never invents a machine-local
folder there.  Only a local-mode session without the setting gets a private
temporary folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Local-mode fallback folders, one per SparkContext, made on first use.
_LOCAL_ROOTS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``.

    The setting is read from the session.  When it is unset and the session
    runs in local mode, a fresh temporary folder is made and recorded in the
    session (and as the RDD checkpoint folder); on a cluster an unset value
    is an error, because a local folder would not be visible to executors.
    """
    root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:
            root = None
    if not root:
        root = _LOCAL_ROOTS.get(id(spark.sparkContext))
    if root:
        root = root.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; jobs need a shared folder for their tables"
        )
    root = tempfile.mkdtemp(prefix="tablewright-")
    _LOCAL_ROOTS[id(spark.sparkContext)] = root
    spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below :func:`scratch_root` for one run of a job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised to the shared checkpoint folder, its lineage cut.

    A reliable checkpoint survives lost executors, unlike cached or
    locally checkpointed data.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
