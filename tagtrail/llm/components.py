"""Connected components of a graph by alternating large-star and small-star steps, two Spark joins a round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import saved


def _hang_on_smallest(edges: DataFrame) -> DataFrame:
    """Link every (node, other) with a larger ``other`` to the smallest neighbour of ``node``."""
    # Written first, so that Spark can split the links of a very common node in the join.
    least = saved(edges.groupBy("node").agg(F.min("other").alias("least")), "smallest_neighbours")
    return edges.join(least, "node").select("node", "other", F.least("node", "least").alias("least"))


def component_of(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (node, component), one row per linked id.

    The smallest id of a component has no row of its own.  ``links`` has the columns ``a`` and ``b``.
    A round first hangs the larger neighbours of every node on its smallest neighbour, then does the
    same with the smaller ones.  Both steps keep the components as they are and shorten all paths, so
    the number of rounds grows with the logarithm of the longest path.  The result is a star around
    each smallest id.
    """
    tree = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "components",
    )
    state = None
    while True:
        size, digest = tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if (size, digest) == state:
            return tree.select("node", F.col("other").alias("component"))
        state = (size, digest)
        both = tree.union(tree.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _hang_on_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _hang_on_smallest(saved(large.distinct(), "components"))
        tree = saved(
            small.select("node", F.col("least").alias("other"))
            .union(small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct(),
            "components",
        )
