"""Reports each time a live feature enters or leaves an area."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventmap.functions.geometry import strictly_inside_cols, z2_cell
from eventmap.operators.spatial import boxes_by_cell
from eventmap.streaming.features import classify_messages


def areas_of_messages(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Each valid message with the ids of the areas that strictly contain its point.

    Deletions and messages without a point are in none.  ``areas`` has ``area_id``
    and the four bounds of a box.
    """
    messages = classify_messages(records).where(F.col("is_delete") | F.col("reason").isNull()).select(
        "fid", "partition", "offset", "timestamp", F.when(~F.col("is_delete"), F.col("_p.attrs.geom")).alias("geom"))
    cells, bits = boxes_by_cell(areas, "area_id")
    inside = F.filter("boxes", lambda b: strictly_inside_cols(
        F.col("geom.x"), F.col("geom.y"), b["west"], b["south"], b["east"], b["north"]))
    return messages.withColumn("cell", z2_cell("geom", bits, as_long=True)).join(cells, "cell", "left").select(
        "fid", "partition", "offset", "timestamp",
        F.coalesce(F.transform(inside, lambda b: b["area_id"]), F.array().cast("array<bigint>")).alias("areas"))


def crossings(records: DataFrame, areas: DataFrame) -> DataFrame:
    """A stream of crossings from a stream of feature messages (a folder or Kafka).

    One row for each message and area where being inside changes.  Spark's state
    store keeps the areas of each feature that is inside any, so a restart goes on
    where the stream stopped.  A feature's messages count in offset order.  They come
    from one partition of the topic, so one task has to read them anyway; it
    holds those of one micro-batch at a time.
    """
    moves = areas_of_messages(records, areas).select(
        "fid", "partition", "offset", F.unix_micros("timestamp").alias("at"), "areas")
    return moves.groupBy("fid").applyInPandasWithState(
        _changes, "area_id long, partition int, offset long, fid string, at long, crossing string",
        "areas array<bigint>", "append", GroupStateTimeout.NoTimeout).select(
        "area_id", "partition", "offset", "fid", F.timestamp_micros("at").alias("timestamp"), "crossing")


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    inside = set(state.get[0]) if state.exists else set()
    rows = []
    for message in pd.concat(batches).sort_values("offset").itertuples():
        now = set(map(int, message.areas))
        rows += [(area, message.partition, message.offset, key[0], message.at, "enter" if area in now else "exit")
                 for area in sorted(inside ^ now)]
        inside = now
    if inside:
        state.update((sorted(inside),))
    elif state.exists:
        state.remove()
    yield pd.DataFrame(rows, columns=["area_id", "partition", "offset", "fid", "at", "crossing"])
