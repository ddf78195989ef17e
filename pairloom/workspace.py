"""Shared storage for job outputs and checkpoints.

Jobs that write files or cut lineage need a folder every executor can reach. The cluster
names it in ``spark.checkpoint.dir``; this module reads that setting (or the folder already
given to ``SparkContext.setCheckpointDir``). Only a local-mode session with neither gets a
fresh folder of its own; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and outputs of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # Local mode: every executor thread shares this machine's file system.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pairloom-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
        "to a path on storage that every executor can reach."
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/pairloom-runs/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Jobs with Python functions (user functions, Arrow batch operators) unpickle code from
    this package on the executors. A zip of the package is written to the shared folder,
    whatever file system holds it, once per application and added with ``addPyFile``.
    """
    import io
    import zipfile
    from pathlib import Path

    import pairloom

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = Path(pairloom.__file__).resolve().parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        for path in sorted(root.rglob("*.py")):
            zf.write(path, path.relative_to(root.parent))
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{run_dir(spark, 'package')}/pairloom.zip")
    stream = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    stream.write(packed.getvalue())
    stream.close()
    sc.addPyFile(target.toString())
    _SHIPPED.add(sc.applicationId)
