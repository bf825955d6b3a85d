"""The record store run from its stream of API requests.

A micro-batch is answered as a whole.  Every id has one life: it begins with the
store or with the request that creates it, and ends with the first delete after
that.  Whether a record existed when a request came is then a comparison of
request numbers, so requests are joined with lives, never replayed one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.records import MALFORMED
from stowline.operators import requests as req
from stowline.operators.decode import decode_json
from stowline.operators.numbering import running_sum
from stowline.operators.records import keyed_events
from stowline.schemas import OPERATIONAL_COLUMNS
from stowline.session import path_exists
from stowline.sinks.topics import publish
from stowline.streaming.versioned import VersionedTable

KEPT = ("request_id", "received_at", "method", "path", "path_id")
BEFORE_ALL = -1  # the version that the store starts from


class RecordStore:
    """Records, last used id, answers and published events under ``root``.

    All that batch ``n`` makes follows from the versions before ``n``, so a batch
    that is replayed gives the same ids and answers."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.spark, self.root = spark, root
        self.records, self.last_id, self.created, self.answered = (
            VersionedTable(spark, f"{root}/{name}") for name in ("records", "last_id", "created", "answered")
        )
        if self.records.current_version() is None:
            self.last_id.commit(initial.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("id")), BEFORE_ALL)
            self.records.commit(initial.select(*OPERATIONAL_COLUMNS), BEFORE_ALL)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Answer one batch; its requests act in the order of their numbers."""
        requests = batch.withColumn("received_at", F.lit(None).cast("timestamp"))
        old = self.records.read(self.records.latest_before(batch_id))
        last_id = self.last_id.read(self.last_id.latest_before(batch_id)).first().id
        self.created.commit(req.number_creates(req.valid_creates(requests), last_id), batch_id)
        created = self.created.read(batch_id)
        self.answered.commit(self._answer(requests, old, created), batch_id)
        answered = self.answered.read(batch_id)
        gone = answered.where("method = 'DELETE' and status = 204").select("id")
        rows = old.unionByName(created.select(*OPERATIONAL_COLUMNS)).join(gone, "id", "left_anti")
        patches = answered.where("method = 'PUT' and status = 204")
        self.records.commit(req.apply_patches(rows, patches), batch_id)
        self.last_id.commit(created.agg(F.coalesce(F.max("id"), F.lit(last_id)).alias("id")), batch_id)
        topic = f"{self.root}/topic/batch={batch_id}"
        if not path_exists(self.spark, f"{topic}/_SUCCESS"):
            publish(keyed_events(created), "todo_created", topic)

    def _answer(self, requests: DataFrame, old: DataFrame, created: DataFrame) -> DataFrame:
        """The requests with their decoded bodies, ``status`` and ``id``."""
        decoded = decode_json(req.with_path_id(requests), "body", list(KEPT)).drop("id")
        lives = old.select("id", F.lit(None).cast("bigint").alias("born")).union(created.select("id", "request_id"))
        later = F.col("born").isNull() | (F.col("request_id") > F.col("born"))
        ends = (
            req.item_requests(requests, "DELETE")
            .join(lives, "id")
            .where(later)
            .groupBy(F.col("id").alias("path_id"))
            .agg(F.min("request_id").alias("died"))
        )
        lives = lives.select(F.col("id").alias("path_id"), "born", F.lit(True).alias("known"))
        known = (
            decoded.join(created.select("request_id", F.col("id").alias("created_id")), "request_id", "left")
            .join(lives, "path_id", "left")
            .join(ends, "path_id", "left")
        )
        exists = F.col("known").isNotNull() & later & (F.col("died").isNull() | (F.col("request_id") <= F.col("died")))
        malformed = F.coalesce(F.col("error") == MALFORMED, F.lit(False))
        method, collection = F.col("method"), F.col("path") == req.COLLECTION_PATH
        status = (
            F.when(collection & (method == "POST"), F.when(malformed, 406).otherwise(201))
            .when(collection & (method == "GET"), 200)
            .when(~(F.col("path_id").isNotNull() & method.isin("GET", "PUT", "DELETE")) | ~exists, 404)
            .when(method == "GET", 200)
            .when((method == "PUT") & malformed, 406)
            .otherwise(204)
        )
        more = F.when(status == 201, 1).when((method == "DELETE") & (status == 204), -1).otherwise(0)
        counted = running_sum(
            known.withColumn("status", status).withColumn("more", more), "request_id", "more", "records"
        )
        empty = collection & (method == "GET") & (F.col("records") + F.lit(old.count()) == 0)
        return counted.select(
            "request_id",
            "received_at",
            "method",
            F.coalesce("created_id", "path_id").alias("id"),
            F.when(empty, 204).otherwise(F.col("status")).alias("status"),
            *("title", "description", "done", "has_due_date", "start", "due"),
        )

    def answers(self) -> DataFrame:
        """Every answer so far: ``request_id``, ``status`` and ``id``."""
        answered = self.answered.read_all()
        if answered is None:
            return self.spark.createDataFrame([], "request_id bigint, status int, id bigint")
        return answered.select("request_id", "status", "id")


def serve(store: RecordStore, requests: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Answer a stream of requests batch by batch."""
    writer = requests.writeStream.foreachBatch(store.apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
