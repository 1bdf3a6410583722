"""Readers of published datasets see one whole version, whatever happens to later attempts."""

import pytest

from heartscope.plans import jobs, queries
from heartscope.sources import versions
from heartscope.sources.tables import Tables


def test_versions_count_up_and_stay_whole(spark, tmp_path):
    root = str(tmp_path)
    assert versions.published(spark, root) == {}

    def write(n, stop=False):
        def both(folder):
            spark.range(n).write.parquet(f"{folder}/a")
            if stop:
                raise RuntimeError("stopped")
            spark.range(2 * n).write.parquet(f"{folder}/b")
        return both

    def read(version):
        folder = versions.published(spark, root)[version]
        return [spark.read.parquet(f"{folder}/{name}").count() for name in "ab"]

    assert versions.publish(spark, root, write(1)) == 1
    with pytest.raises(RuntimeError, match="stopped"):
        versions.publish(spark, root, write(5, stop=True))
    assert list(versions.published(spark, root)) == [1] and read(1) == [1, 2]
    assert versions.publish(spark, root, write(3)) == 2
    assert read(1) == [1, 2] and read(2) == [3, 6]


def test_a_number_taken_meanwhile_is_left_to_its_owner(spark, tmp_path):
    root, other = str(tmp_path), []

    def slow(folder):
        spark.range(1).write.parquet(f"{folder}/a")

    def overtaken(folder):
        slow(folder)
        other.append(versions.publish(spark, root, slow))

    assert versions.publish(spark, root, overtaken) == 2 and other == [1]
    assert versions._claim(spark, f"{root}/versions/2", "data-x\n") is False
    (tmp_path / "versions" / "3").write_text("data-unfin")  # still being written
    assert sorted(versions.published(spark, root)) == [1, 2]


def test_bundle_is_read_back_from_its_version(spark, odd_dir, tmp_path):
    t, root = Tables(spark, odd_dir), str(tmp_path)
    with pytest.raises(FileNotFoundError):
        jobs.read_published_bundle(spark, root)
    clean = queries._clean(spark, odd_dir)
    assert jobs.publish_dashboard_bundle(spark, t.predictions, t.model_runs, t.attributions, clean, root) == 1
    version, datasets = jobs.read_published_bundle(spark, root)
    exported = queries.export_dashboard_bundle(spark, odd_dir).collect()
    assert version == 1 and {n: df.count() for n, df in datasets.items()} == {r.dataset: r.row_count for r in exported}
