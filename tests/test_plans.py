"""Plan properties: batch jobs stay in the JVM and read only what they need."""

import pytest

from eventmap.plans import area_queries, export_queries, store_queries, text_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")

BATCH_JOBS = [export_queries.convert_features, export_queries.ingest_report,
              export_queries.duplicate_event_lines, export_queries.latest_event_versions,
              export_queries.field_fill_profile, store_queries.daily_cell_counts,
              store_queries.store_buffer_query, store_queries.buffer_ring_bounds,
              area_queries.multi_area_counts, area_queries.points_near_sites,
              area_queries.point_buffers, text_queries.word_count_batch, text_queries.top_words]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_hold_no_python(spark, tables_dir, job):
    plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_store_scans_prune_columns(spark, tables_dir):
    plan = store_queries.daily_cell_counts(spark, tables_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<fid:string,dtg:timestamp_ntz,geom:struct<x:double,y:double>>" in plan


def test_area_join_broadcasts_cells_not_points(spark, tables_dir):
    plan = area_queries.multi_area_counts(spark, tables_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
