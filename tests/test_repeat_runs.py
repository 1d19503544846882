"""Writing jobs run twice on the same folders."""

from facetflow.plans import jobs
from facetflow.sources.versioned import committed_versions


def test_second_dictionary_update_adds_nothing(spark, data_dir, tmp_path):
    landing, store = f"{data_dir}/sf0.001", str(tmp_path / "dictionary")
    first = jobs.update_color_dictionary(spark, landing, store)
    assert first.count() > 0
    assert first.filter("color_code is null or sheet_index is not null").count() == 0
    second = jobs.update_color_dictionary(spark, landing, store)
    assert (second.count(), second.columns) == (0, first.columns)
    assert len(committed_versions(spark, store, "generation")) == 1


def test_merging_the_same_exports_again_changes_nothing(spark, data_dir, tmp_path):
    landing, root = f"{data_dir}/sf0.001", str(tmp_path / "master")
    first, second = (jobs.merge_exports(spark, landing, root) for _ in range(2))
    assert first.count() > 0
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
