"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources import store


def _stars(links: DataFrame) -> DataFrame:
    """Move every link closer to the smallest node that its ends know of.

    First each node's larger neighbours are linked to its smallest neighbour, then each
    node's smaller ones; ``u`` is always larger than ``v``.
    """
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, of all nodes with a link.

    ``links`` has two columns of numbers; direction, repeats, nulls and links of a node to
    itself do not matter.  The table is written between steps, so lineage stays short,
    and shrinks to one link per node, in about as many steps as the logarithm of the
    longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    print_of = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")))
    links, before = store.materialize(links, "links"), None
    while (now := links.agg(*print_of).first()) != before and now[0]:
        before, links = now, store.materialize(_stars(links), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
