"""Where jobs keep their intermediate and output data.

Jobs that write tables, stream checkpoints or cut lineage need a folder that
every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; jobs never fall back to a machine-local temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session in local mode without one gets a fresh temporary folder, as
    everything runs on one machine there.  A cluster session must name a
    shared folder in ``spark.checkpoint.dir``; otherwise this fails."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowline-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stowline/{job}/{uuid.uuid4().hex}"


def run_suffix() -> str:
    """A short unique suffix for catalog names created by one run."""
    return uuid.uuid4().hex[:12]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Set ``name`` for the actions inside the block; afterwards it is as before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file system that holds ``path`` has such a file or folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
