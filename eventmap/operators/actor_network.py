"""The weight of actors in the network of who acts on whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmap.session import written

# Every so many steps, the rest of the way is estimated from the last ones.
STEPS = 4


def actor_ranks(events: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """PageRank of the actors in ``events`` (actor1Code acts on actor2Code): actor and rank.

    Each event passes on an equal share of the rank of the actor who acts.  Events without one of the
    codes, or of an actor with itself, don't count.  The ranks sum to 1.

    Actors who never act give their rank to all others alike.  That scales all ranks by the same
    factor, so the steps leave it out, and dividing by the sum at the end makes up for it.
    Steps soon shrink by a steady factor.  From it follows about where they lead, and they go
    on from there, until one changes no rank by more than the share ``tolerance``.
    """
    pairs = written(events.where("actor1Code <> actor2Code").groupBy("actor1Code", "actor2Code")
                    .agg(F.count("*").alias("events")), "actor-pairs")
    acted = pairs.groupBy("actor1Code").agg(F.sum("events").alias("all_events"))
    links = written(pairs.join(acted, "actor1Code").select(
        F.col("actor1Code").alias("source"), F.col("actor2Code").alias("actor"),
        (damping * F.col("events") / F.col("all_events")).alias("share")), "actor-links")

    weights = links.select("actor", F.lit(1.0).alias("weight")).distinct()
    number, last = 0, None
    while True:
        # Actors on whom nobody acts have no row; their weight is 1.
        sources = weights.select(F.col("actor").alias("source"), "weight")
        new = links.join(sources, "source", "left").groupBy("actor").agg(
            (1.0 + F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))).alias("new"))
        change = F.col("new") - F.col("weight")
        stepped = written(new.join(weights, "actor"), "actor-weights")
        moved, most = stepped.agg(F.sum(change), F.max(F.abs(change) / F.col("new"))).first()
        number += 1
        factor = moved / last if last else 0.0
        last = moved
        done = most is None or most <= tolerance
        rest = factor / (1.0 - factor) if not done and number % STEPS == 0 and 0.0 < factor <= damping else 0.0
        weights = stepped.select("actor", F.greatest(F.lit(1.0), F.col("new") + rest * change).alias("weight"))
        if done:
            break
    others = acted.select(F.col("actor1Code").alias("actor")).join(weights, "actor", "anti")
    everyone = weights.union(others.withColumn("weight", F.lit(1.0)))
    total = everyone.agg(F.sum("weight")).first()[0]
    return everyone.select("actor", (F.col("weight") / F.lit(total)).alias("rank"))
