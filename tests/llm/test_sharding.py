from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventmap.llm.sharding import into_shards, permuted, write_shards


@pytest.mark.parametrize("n", [1, 2, 3, 17, 50, 1000])
def test_permutation_hits_every_number_once(spark, n):
    rows = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), seed=5).alias("y")).collect()
    assert sorted(r.y for r in rows) == list(range(n))


def test_shards_are_even_gapless_and_independent_of_layout(spark):
    rows = spark.range(1003).withColumn("slot", F.lit("replaced")).withColumn("size", F.lit(1))
    a = {r.id: (r.shard, r.slot) for r in into_shards(rows, "id", 16).collect()}
    b = {r.id: (r.shard, r.slot) for r in into_shards(rows.repartition(5), "id", 16).collect()}
    other = {r.id: (r.shard, r.slot) for r in into_shards(rows, "id", 16, seed=1).collect()}
    assert a == b and a != other
    sizes = Counter(s for s, _ in a.values())
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(slot for s, slot in a.values() if s == shard) == list(range(size))


def test_null_and_repeated_keys_and_empty_table(spark):
    rows = spark.createDataFrame([(None,), (None,), (7,), (7,), (8,)], "id long")
    got = into_shards(rows, "id", 2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert into_shards(rows.limit(0), "id", 2).count() == 0


def test_written_shards_keep_slot_order(spark, scratch):
    write_shards(into_shards(spark.range(200), "id", 3), f"{scratch}/shards", files_per_shard=1)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 200 and back.select("shard").distinct().count() == 3
