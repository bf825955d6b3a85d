"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that its predecessor
kept, and the folder of input tables.  Its result is written as Parquet and read
back for the next one, so a lost executor never costs more than one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.exact_dedup import drop_copies
from stowline.llm.mixing import repeat_documents
from stowline.llm.packing import pack, tokenize_pieces
from stowline.llm.quality import fit_quality, score_quality
from stowline.llm.queries import MIX_SHARE, MIX_WEIGHTS
from stowline.llm.simhash import drop_near_copies
from stowline.llm.tables import read, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.where(score_quality(F.col("text"), model) >= 0.5)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space only."""
    return drop_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until sources have their target weights."""
    return repeat_documents(docs, MIX_WEIGHTS, MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The manifest of the training set: which tokens of which document stand where in which sequence."""
    pieces = tokenize_pieces(docs)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_of_equal_texts),
    ("near dedup", keep_one_of_similar_texts),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
