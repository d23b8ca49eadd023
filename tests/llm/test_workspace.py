"""Test the shared helpers for intermediate tables and bounded sampling."""

import pytest

from hydroprofile import filesystem
from hydroprofile.llm.frames import bounded_sample
from hydroprofile.llm.workspace import workspace
from tests.comparison import collect_rows


def test_workspace_cleans_up_tables_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), workspace(spark, "test") as materialize:
        materialized_df = materialize(spark.range(5))
        assert materialized_df.count() == 5
        raise ZeroDivisionError
    assert not any(
        filesystem.exists(spark, path) for path in materialized_df.inputFiles()
    )
    assert spark.conf.getAll == original_conf


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        collect_rows(bounded_sample(spark.range(0, 5000, 1, n), 40, 1)) for n in (1, 7)
    )
    assert first == second and len(set(first)) == 40
