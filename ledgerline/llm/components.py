"""Connected components of a link table, as repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.session import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links(a, b)``: rows ``(node, component)``.

    The component is its smallest node.  Large-star and small-star steps
    (Kiveris et al., 2014) pull every node towards the smallest neighbour until
    each component is a star.  Grouped minima combine before the shuffle, and
    the joins can split a node with very many links.  Every step is cut off with
    a reliable checkpoint, so a lost executor costs one step at most.  Rows
    with a null end and links from a node to itself are ignored; an empty table
    gives an empty result.
    """
    shared_folder(links.sparkSession)
    edges = _stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("a is not null and b is not null and a <> b").distinct())
    state = _digest(edges)
    while state[0]:
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(nearest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        pulled = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _stored(pulled.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _digest(edges)
        if state == before:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _stored(frame: DataFrame) -> DataFrame:
    return frame.checkpoint()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
