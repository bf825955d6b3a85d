"""One job per operator over the stored input tables.  Each takes the session
and the folder that holds ``<table>.parquet``, and returns one row per
document, page, conversation, piece or match, with digests where the full
result is text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.disclosure import FORMS, KINDS, find_disclosures
from stowline.llm.divergence import audit_sources
from stowline.llm.exact_dedup import find_copies
from stowline.llm.html_text import extract_text
from stowline.llm.mixing import mix_sources
from stowline.llm.packing import pack, tokenize_pieces
from stowline.llm.quality import fit_quality, held_out, score_quality
from stowline.llm.repeats import find_repeats
from stowline.llm.sharding import SlotMap, assign_shards, plan_slots, rebalance, slot_sizes, with_slots
from stowline.llm.simhash import group_near_copies
from stowline.llm.tables import read, staged
from stowline.llm.top_k import top_products
from stowline.session import work_folder

SHARDS = 8
MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    pieces = tokenize_pieces(read(spark, folder, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def shard_documents(spark: SparkSession, folder: str, maps: str | None = None) -> DataFrame:
    """Eight shards of nearly equal bytes, and every document's place in its shard.

    The slot map is stored in the folder ``maps``.  A later run with that folder
    edits the last version, so that only a few slots move when the table has grown."""
    slotted = staged(with_slots(read(spark, folder, "documents")), "shards")
    sizes, maps = slot_sizes(slotted), maps or work_folder(spark, "shard_maps")
    old = SlotMap.latest(spark, maps)
    slot_map = plan_slots(sizes, SHARDS) if old is None else rebalance(old, sizes, SHARDS)
    slot_map.save(spark, maps)
    return assign_shards(slotted, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    mixed = mix_sources(read(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, against all others."""
    return top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, by text without white space."""
    return find_copies(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked within three bits."""
    groups = group_near_copies(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled part of the corpus."""
    docs = read(spark, folder, "documents")
    model = fit_quality(docs, read(spark, folder, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score_quality(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, folder, "pages")
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    found = find_repeats(read(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + gone).cast("bigint").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that disclose it."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    forms = KINDS[: len(FORMS)]
    return find_disclosures(read(spark, folder, "documents")).select(
        "doc_id",
        *(count(kind) for kind in forms),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*forms))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's choice of words is from every other's, and the words that set it apart."""
    return audit_sources(read(spark, folder, "documents"))
