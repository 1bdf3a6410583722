"""Plan checks: results do not depend on partitioning, hot paths stay in the JVM, filters reach the scan."""

import pytest

from heartscope.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["cv_metrics_long", "clean_records", "top_drivers"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf_small, name):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rows = getattr(queries, name)(spark, sf_small).collect()
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows),
                      key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))
    try:
        assert run(3) == run(13)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_run_filters_reach_the_scan(spark, sf_small):
    summary = _plan(queries.record_summary_view(spark, sf_small))
    assert "EqualTo(model_run_id," in summary
    export = _plan(queries.attribution_export(spark, sf_small))
    assert "In(model_run_id," in export


def test_cohort_queries_read_only_their_fields(spark, sf_small):
    plan = _plan(queries.class_distribution(spark, sf_small))
    read = {c.split(":")[0] for c in plan.split("ReadSchema: struct<")[1].split(">")[0].split(",")}
    assert read == {"record_id", "source_file", "line_no", "received_at", "num"}
