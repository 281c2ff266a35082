"""Connected components of a link table, without collecting it anywhere.

Every round gives each node the first of its neighbours and itself in some
order, and contracts the links to these choices. The order is that of the ids
in one round, which folds any number of nodes around a smallest one at once,
and that of a fresh hash in the next, which shortens long chains by a constant
factor. So the number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Component of each node that has a link.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and links
    of a node to itself don't matter. Returns ``id`` and ``component_id``, the
    smallest id that can be reached.
    """
    edges = scratch.save(
        links.where("a <> b").select(F.explode(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        .select("e.*").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps)
        order = lambda c: F.xxhash64(F.lit(turn), c) if turn % 2 else F.col(c)
        rank = lambda c: F.struct(order(c).alias("h"), F.col(c).alias("id"))
        chosen = scratch.save(
            edges.groupBy("a").agg(F.min(rank("b")).alias("near"))
            .select(F.col("a").alias("id"), F.least("near", rank("a"))["id"].alias("to")))
        steps.append(chosen)
        end_a = chosen.select(F.col("id").alias("a"), F.col("to").alias("to_a"))
        end_b = chosen.select(F.col("id").alias("b"), F.col("to").alias("to_b"))
        edges = scratch.save(
            edges.join(end_a, "a").join(end_b, "b").where("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = steps[-1]
    for step in reversed(steps[:-1]):
        later = roots.select(F.col("id").alias("to"), F.col("to").alias("root"))
        roots = step.join(later, "to", "left").select("id", F.coalesce("root", "to").alias("to"))
    roots = scratch.save(roots)
    smallest = roots.groupBy("to").agg(F.min("id").alias("component_id"))
    return scratch.save(roots.join(smallest, "to").select("id", "component_id"))
