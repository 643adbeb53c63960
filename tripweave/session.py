"""Where jobs keep their tables, reports and checkpoints.

Jobs write under one shared folder. It is ``spark.tripweave.workspace`` when
set, else a ``tripweave`` folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage. Only a
local session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.tripweave.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; a local session without one gets a temporary one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripweave-checkpoints-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared workspace folder."""
    root = spark.conf.get(WORKSPACE_CONF, None) or posixpath.join(checkpoint_dir(spark), "tripweave")
    return posixpath.join(root, *parts)


def fresh_workspace(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the workspace for one job run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return workspace(spark, kind, f"{stamp}-{uuid.uuid4().hex[:8]}")


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from separate driver threads and return their results by name.

    Spark schedules jobs from several threads side by side, so independent
    table writes share the cluster instead of queueing. The first failure is
    raised after every task has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    results: dict = {}
    errors: list[BaseException] = []
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except BaseException as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results
