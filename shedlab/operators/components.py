"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedlab.session import written_table


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``links``; ``root`` is the smallest node
    of its component.

    Alternates two steps that keep the components and only ever replace links
    by links to smaller nodes, until the links form one star per component
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    The smallest neighbour comes from an aggregate, so a node with very many
    links is combined before the shuffle, and each round is a written table,
    so a lost executor costs one round at most.  Null nodes and links of a
    node to itself are ignored; an empty table gives no rows.
    """
    pair = [F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")]
    edges = written_table(
        links.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(*pair).distinct(), "links"
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            )
        seen = state
        edges = written_table(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to its smallest one."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links its smaller neighbours, and itself, to the smallest one."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()
