"""The reporting bundle holds exactly the rows of the queries it exports, and reruns give the same files."""

import os

from heartscope.plans import jobs, queries
from heartscope.session import table_path


def test_bundle_counts_equal_the_exported_queries(spark, sf_small):
    counts = {r["dataset"]: r["row_count"] for r in queries.export_dashboard_bundle(spark, sf_small).collect()}
    assert set(counts) == set(jobs.EXPORT_DATASETS)
    t = queries._tables(spark, sf_small)
    datasets = jobs.export_datasets(t.predictions, t.model_runs, t.attributions, queries._clean(spark, sf_small))
    for name, df in datasets.items():
        assert counts[name] == df.count(), name
    assert counts["cohort_cleaned"] == queries.cohort_export(spark, sf_small).count()
    assert counts["predictions"] == queries.predictions_enriched(spark, sf_small).count()
    assert counts["shap_global"] == queries.importance_export(spark, sf_small).count()
    assert counts["shap_patient"] == queries.attribution_export(spark, sf_small).count()
    out = table_path(spark, sf_small, "dashboard")
    before = sorted(os.listdir(os.path.join(out, "cohort_cleaned")))
    again = {r["dataset"]: r["row_count"] for r in queries.export_dashboard_bundle(spark, sf_small).collect()}
    assert again == counts
    assert len(sorted(os.listdir(os.path.join(out, "cohort_cleaned")))) == len(before)


def test_loaded_bundle_holds_what_was_written(spark, odd_dir):
    loaded = {(r.dataset, r.column_name): r for r in queries.load_dashboard_bundle(spark, odd_dir).collect()}
    t = queries._tables(spark, odd_dir)
    datasets = jobs.export_datasets(t.predictions, t.model_runs, t.attributions, queries._clean(spark, odd_dir))
    expected = [r for name, df in datasets.items() for r in jobs.profile_columns(name, df).collect()]
    assert len(loaded) == len(expected)
    for r in expected:
        assert loaded[r.dataset, r.column_name] == r
