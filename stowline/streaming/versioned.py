"""A table written version by version, with atomic commits.

Version ``n`` is written into a folder of its own; only then is its commit
recorded, which names the folder.  Every attempt takes a new folder, and a version
that is committed is never written again.  So retries and replays change
nothing, and readers, who follow the commit records, keep what they opened.

A version can be the whole table, rewritten from the one before, or what a run
adds to it; ``read`` gives one version, ``read_all`` all of them together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.session import path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> dict[int, str]:
        """The folder of each committed version."""
        if not path_exists(self.spark, f"{self.root}/commits"):
            return {}
        commits = self.spark.read.schema("folder string, version int").json(f"{self.root}/commits")
        return {r["version"]: r["folder"] for r in commits.collect()}

    def latest_before(self, version: int) -> int | None:
        return max((v for v in self._commits() if v < version), default=None)

    def current_version(self) -> int | None:
        return max(self._commits(), default=None)

    def read(self, version: int | None = None) -> DataFrame | None:
        commits = self._commits()
        version = max(commits, default=None) if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{commits[version]}")

    def read_all(self) -> DataFrame | None:
        """The rows of every version; columns that a version lacks are null."""
        folders = [f"{self.root}/{folder}" for folder in self._commits().values()]
        return self.spark.read.option("mergeSchema", True).parquet(*folders) if folders else None

    def commit(self, df: DataFrame, version: int) -> None:
        if version in self._commits():
            return
        folder = f"v{version}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        self.spark.range(1).select(F.lit(folder).alias("folder")).write.mode("overwrite").json(
            f"{self.root}/commits/version={version}"
        )
