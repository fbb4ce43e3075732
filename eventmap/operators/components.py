"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmap.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the least node of its component: node, component.

    Every round hooks each node to its least neighbour, follows those hooks to their
    end in steps of doubling length, and goes on with the edges between the ends.  That
    at least halves the number of groups that still have edges.
    """
    found = None
    edges = written(edges.select("a", "b"), "edges")
    while True:
        ends = edges.union(edges.select("b", "a"))
        hooks = written(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
            "node", F.least("node", "b").alias("component")), "hooks")
        moved = True
        while moved:
            further = hooks.select(F.col("node").alias("component"), F.col("component").alias("end"))
            hooks = written(hooks.join(further, "component").select(
                "node", F.col("end").alias("component"), (F.col("end") != F.col("component")).alias("moved")), "hooks")
            moved = not hooks.where("moved").isEmpty()
        hooks = hooks.drop("moved")
        ends_of = {side: hooks.select(F.col("node").alias(side), F.col("component").alias(f"end_{side}")) for side in "ab"}
        if found is None:
            found = hooks
        else:
            further = hooks.select(F.col("node").alias("component"), F.col("component").alias("end"))
            found = written(found.join(further, "component", "left").select(
                "node", F.coalesce("end", "component").alias("component")), "components")
        edges = written(edges.join(ends_of["a"], "a").join(ends_of["b"], "b").where("end_a <> end_b").select(
            F.col("end_a").alias("a"), F.col("end_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return found
