"""Measures how far the messages of a topic are out of time order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventmap.streaming.runner import run_available

_COUNTS = "messages long, late_messages long, max_late_us long"


def run_late_messages(records: DataFrame, changes: str, checkpoint: str) -> DataFrame:
    """Per topic and key, the messages that are earlier than one before them.

    ``records`` is a stream of one or more topics.  A message is late when its timestamp
    is before the greatest one at lower offsets of its key; however late, it counts.
    Spark's state store keeps that timestamp and the counts of each key.  Each
    micro-batch writes the counts it changed to ``changes`` (replaced if the batch
    runs again).  Returns the latest counts: topic, fid, messages, late_messages
    and max_late_us, the most microseconds a message was behind.
    """
    counts = records.select("topic", F.col("key").cast("string").alias("fid"), "offset",
                            F.unix_micros("timestamp").alias("at")).groupBy("topic", "fid").applyInPandasWithState(
        _count, f"topic string, fid string, {_COUNTS}", f"{_COUNTS}, greatest long", "update",
        GroupStateTimeout.NoTimeout)
    run_available(counts, checkpoint, output_mode="update", foreach_batch=lambda batch, number:
                  batch.write.mode("overwrite").parquet(f"{changes}/seq={number:07d}"))
    log = records.sparkSession.read.schema(counts.schema).parquet(changes)
    last = F.max_by(F.struct("late_messages", "max_late_us"), "messages")
    return log.groupBy("topic", "fid").agg(F.max("messages").alias("messages"), last.alias("last")).select(
        "topic", "fid", "messages", "last.*")


def _count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    messages, late, most, greatest = state.get if state.exists else (0, 0, 0, np.iinfo("int64").min)
    at = pd.concat(batches).sort_values("offset")["at"].to_numpy("int64")
    before = np.maximum.accumulate(np.append(greatest, at))
    behind = np.where(at < before[:-1], before[:-1] - at, 0)
    after = (messages + len(at), late + int((behind > 0).sum()), max(most, int(behind.max())))
    state.update((*after, int(before[-1])))
    yield pd.DataFrame([(*key, *after)], columns=["topic", "fid", "messages", "late_messages", "max_late_us"])
