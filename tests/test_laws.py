"""Laws of the jobs whose output is not fixed exactly, checked on the tables."""

from pyspark.sql import functions as F

from eventmap.plans import area_queries, store_queries, text_queries


def test_approx_distinct_words_within_five_percent(spark, tables_dir):
    est = text_queries.approx_distinct_words(spark, tables_dir).first().distinct_words
    exact = text_queries.word_count_batch(spark, tables_dir).count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_fids_per_day_within_five_percent(spark, tables_dir):
    est = {r.day: r.distinct_fids for r in
           store_queries.approx_distinct_fids_per_day(spark, tables_dir).collect()}
    sf = spark.read.parquet(f"{tables_dir}/stored_features.parquet")
    exact = {r.day: r.n for r in sf.groupBy(F.to_date("dtg").alias("day"))
             .agg(F.count_distinct("fid").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_frequent_words_thresholds(spark, tables_dir):
    counts = {r.word: r["count"] for r in text_queries.word_count_batch(spark, tables_dir).collect()}
    n = sum(c for w, c in counts.items() if w != "")
    got = {r.word: r["count"] for r in text_queries.approx_top_words(spark, tables_dir).collect()}
    assert {w for w, c in counts.items() if w and c > 0.005 * n} <= set(got)
    assert all(counts[w] >= 0.0025 * n and abs(c - counts[w]) <= 0.0025 * n for w, c in got.items())


def test_cell_rebalance_laws(spark, tables_dir):
    rows = store_queries.cell_rebalance(spark, tables_dir).collect()
    n = spark.read.parquet(f"{tables_dir}/stored_features.parquet").count()
    assert sum(r.points for r in rows) == n
    assert all(r.points <= n / 100 or r.bits == 30 for r in rows)
    # Final cells never overlap: no cell is a prefix of another.
    cells = {(r.bits, r.cell) for r in rows}
    for bits, cell in cells:
        for b in range(4, bits, 2):
            assert (b, cell >> (bits - b)) not in cells


def test_ring_bounds_contain_points(spark, tables_dir):
    bounds = store_queries.buffer_ring_bounds(spark, tables_dir)
    pts = store_queries.distinct_points(spark, tables_dir)
    bad = (bounds.join(pts, "fid")
           .where(~((F.col("west") < F.col("geom.x")) & (F.col("geom.x") < F.col("east"))
                    & (F.col("south") < F.col("geom.y")) & (F.col("geom.y") < F.col("north"))
                    & (F.abs(F.col("north") - F.col("geom.y") - 0.0008993) < 1e-6))))
    assert bad.count() == 0


def test_point_buffers_are_closed_rings(spark, tables_dir):
    rows = area_queries.point_buffers(spark, tables_dir).collect()
    by_site = {}
    for r in rows:
        by_site.setdefault(r.site_id, {})[r.vertex] = (r.x, r.y)
    assert by_site and all(sorted(v) == list(range(33)) and v[0] == v[32] for v in by_site.values())
