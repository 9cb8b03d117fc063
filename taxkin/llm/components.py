"""Connected components of a link table, by alternating star contraction.

Each round hangs every node's larger neighbours on its smallest neighbour, then its
smaller ones.  Links become stars around the smallest id of each component after a few
rounds (logarithmic in the longest path).  Every round is written with a reliable
checkpoint, so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.session import checkpoint_root


def _state(stars: DataFrame):
    return stars.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    ).first()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest node.

    Self links and nulls are ignored; repeated links count once.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _state(stars)
    while now != before:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            stars.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (
            both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        )
        nearest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(nearest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = small.union(nearest.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        before, now = now, _state(stars)
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
