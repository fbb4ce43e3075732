"""Adaptive Z-order cells: split crowded cells until each holds at most a cap.

Every point gets its 30-bit cell once; the cell of a point at ``b`` bits is
that code shifted right by ``30 - b`` (the Morton code of a coarser grid is a
prefix of the finer one).  Going down the levels, only cells above the cap
are split.  At most 1 / cap-fraction cells can exceed the cap on a level,
so the over-cap lists the driver keeps are small; the points themselves stay
distributed, and the final assignment is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmap.functions.geometry import z2_cell
from eventmap.session import new_run_dir

MAX_BITS = 30


def rebalance_cells(points: DataFrame, geom: str = "geom", cap_fraction: float = 0.01,
                    start_bits: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Final cells (bits, cell, points) after splitting cells above the cap.

    The cap is ``cap_fraction`` of all points (NULL points excluded from the
    cells but counted in N).
    """
    # Points are counted once, per finest cell; all that follows adds up these counts.
    spark, path = points.sparkSession, new_run_dir(points.sparkSession, "cell-counts")
    (points.groupBy(z2_cell(geom, max_bits, as_long=True).alias("z")).agg(F.count(F.lit(1)).alias("n"))
     .write.parquet(path))
    counts = spark.read.schema("z long, n long").parquet(path)
    cap = (counts.agg(F.sum("n")).first()[0] or 0) * cap_fraction
    located = counts.where(F.col("z").isNotNull())

    def prefix(b: int):
        return F.shiftright(F.col("z"), max_bits - b)

    # A child never holds more points than its parent, so the crowded cells
    # of every level come out of one aggregation over all levels at once
    # (partial counts per task first).  At most 1 / cap_fraction cells are
    # crowded per level, which bounds what reaches the driver.
    levels = list(range(start_bits, max_bits + 1, 2))
    per_level = located.select("n", F.explode(F.array(*[
        F.struct(F.lit(b).alias("b"), prefix(b).alias("c")) for b in levels])).alias("p"))
    crowded_rows = (per_level.groupBy("p.b", "p.c").agg(F.sum("n").alias("n"))
                    .where((F.col("n") > F.lit(cap)) & (F.col("b") < F.lit(max_bits)))
                    .select("b", "c").collect())
    over: dict[int, list[int]] = {}
    for r in crowded_rows:
        over.setdefault(int(r.b), []).append(int(r.c))

    # Final level of a point: the first level whose prefix is not crowded.
    expr = None
    for lb in range(start_bits, max_bits + 1, 2):
        cond = ~prefix(lb).isin(over[lb]) if lb in over else F.lit(True)
        expr = F.when(cond, F.lit(lb)) if expr is None else expr.when(cond, F.lit(lb))
        if lb not in over:
            break
    final = located.withColumn("bits", expr)
    final = final.withColumn("cell", F.expr(f"shiftright(z, {max_bits} - bits)"))
    return (final.groupBy("bits", "cell").agg(F.sum("n").alias("points"))
            .select(F.col("bits").cast("int"), F.col("cell").cast("long"), "points"))
