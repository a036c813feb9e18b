"""Where jobs keep files they write: checkpoints, stream state, outputs.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh temporary
folder of its own, so tests and laptop runs work without configuration.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Local folders chosen for sessions that run without the setting, by app id.
_local_roots: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, sets it to a new temporary folder; on a cluster an unset
    value is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or _local_roots.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="blotter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, under the work root.

    Nothing is created; writers create it.  Each run takes a new folder so
    no job ever has to clear an old one.
    """
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def finished_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that are planned in this block remove their shuffle files when they end.

    For jobs of many steps that each store their result: otherwise the executors keep
    the files of all steps until the driver happens to collect its garbage.  A
    DataFrame to be returned is planned after the block, since it may run twice.
    """
    before = spark.conf.get(_CLEANUP_CONF)
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_CONF, before)
