"""A catalog table that streams append to, and that can be rewritten in between.

The table's location holds a folder for each micro-batch, named for the batch.
A batch is written beside it and moved in with one rename, so readers see all of it
or nothing, and a batch that comes again is skipped.  A rewrite puts the new
contents into another location, in a folder named for the last batch that they
hold, and then points the table's name there.  The streams go on after that batch,
with the checkpoints that they have.

A stream of minutes leaves many small files; ``compact`` merges them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stowline.session import path_exists
from stowline.sinks.files import ddl, move_table

FOLDER = "until-"
TARGET_BYTES = 128 * 1024 * 1024


class StreamedTable:
    """The table ``name``, created with its files under ``path`` if it is absent."""

    def __init__(self, spark: SparkSession, name: str, path: str | None = None, schema: T.StructType | None = None):
        self.spark, self.name = spark, name
        if schema is not None and not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE {name} ({ddl(schema)}) USING parquet OPTIONS (recursiveFileLookup 'true')"
                f" LOCATION '{path}/{uuid.uuid4().hex}'"
            )

    def location(self) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'")
        return described.first().data_type

    def _files(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def last_batch(self) -> int:
        """The last micro-batch that the table holds, -1 for none."""
        location = self.location()
        if not path_exists(self.spark, location):
            return -1
        system, place = self._files(location)
        names = [entry.getPath().getName() for entry in system.listStatus(place)]
        return max((int(name.removeprefix(FOLDER)) for name in names if name.startswith(FOLDER)), default=-1)

    def _put(self, rows: DataFrame, location: str, until: int) -> None:
        made = f"{location.rsplit('/', 1)[0]}/_new/{uuid.uuid4().hex}"
        rows.write.parquet(made)
        system, source = self._files(made)
        system.mkdirs(self._files(location)[1])
        if not system.rename(source, self._files(f"{location}/{FOLDER}{until}")[1]):
            raise OSError(f"{made} could not be moved to {location}")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch, unless the table holds it already."""
        if batch_id > self.last_batch():
            self._put(batch, self.location(), batch_id)
            self.spark.sql(f"REFRESH TABLE {self.name}")

    def replace(self, rows: DataFrame) -> None:
        """Let the table hold ``rows``, made from its present contents.  If a
        stream has appended meanwhile, nothing changes and this fails."""
        old, until = self.location(), self.last_batch()
        new = f"{old.rsplit('/', 1)[0]}/{uuid.uuid4().hex}"
        self._put(rows, new, until)
        if (self.location(), self.last_batch()) != (old, until):
            raise RuntimeError(f"{self.name} has changed since; run this again")
        move_table(self.spark, self.name, new)

    def compact(self, target_bytes: int = TARGET_BYTES) -> None:
        """Merge the table's files into as few as hold ``target_bytes`` each."""
        if self.last_batch() >= 0:
            system, place = self._files(self.location())
            files = -(-system.getContentSummary(place).getLength() // target_bytes)
            self.replace(self.spark.table(self.name).repartition(max(1, files)))
