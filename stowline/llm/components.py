"""Connected components of a graph given as links, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.tables import staged


def _ranked(node: str) -> Column:
    """Orders nodes by hash."""
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``); nodes
    have the same root exactly if links join them.

    Each round points every node at the first of its neighbours and itself, in
    a hashed order, and merges nodes with what they point at.  About half of
    the nodes of any component go each round, chains included, so the rounds
    grow with the logarithm of the largest component.  Taking the first
    neighbour is an aggregate that combines before the shuffle, so a node with
    very many links needs no task of its own.  Without links there are no rows."""
    links = staged(links.where("a != b").distinct(), "components")
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    known = False
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a")).toDF("node", "near")
        first = ends.groupBy("node").agg(F.min(_ranked("near")).alias("near"))
        parent = F.least("near", _ranked("node"))["id"].alias("parent")
        parents = staged(first.select("node", parent), "components")
        merged = (
            links.join(parents.toDF("a", "pa"), "a")
            .join(parents.toDF("b", "pb"), "b")
            .where("pa != pb")
            .select(F.col("pa").alias("a"), F.col("pb").alias("b"))
        )
        links = staged(merged.distinct(), "components")
        if known:
            moved = roots.join(parents.toDF("root", "parent"), "root", "left")
            roots = moved.select("node", F.coalesce("parent", "root").alias("root"))
        else:
            roots, known = parents.toDF("node", "root"), True
    return roots
