"""Publishing keyed events to a topic.

With a message broker connector installed, pass ``fmt="kafka"`` and its
options; otherwise the topic is a folder of Parquet files with the broker's
``key``, ``value`` and ``topic`` columns, which the streaming jobs can read
back as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(events: DataFrame, topic: str, location: str, fmt: str = "parquet", **options: str) -> None:
    """Write (key, value) events to ``topic``.  Delivery to a broker is at
    least once; a file topic is written in one commit."""
    out = events.select("key", "value", F.lit(topic).alias("topic"))
    if fmt == "kafka":
        out.write.format("kafka").options(**options).option("topic", topic).save()
    else:
        out.write.mode("append").format(fmt).options(**options).save(location)
