"""Verify that scratch tables are retained while in use and cleaned up afterwards."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from docketry.queries import archive, estimates, landing, pulls
from docketry.session import run_concurrently
from docketry.storage.scratch import (
    materialize,
    materialized,
    scratch_scope,
    get_shared_folder,
)
from tests.support import Stopped, local_files


@pytest.fixture
def new_tables(spark):
    """Return a function listing the scratch table folders created by this test that still exist."""
    scratch_root = Path(urlsplit(get_shared_folder(spark).path).path)
    preexisting_tables = set(scratch_root.glob("scratch_*"))
    return lambda: set(scratch_root.glob("scratch_*")) - preexisting_tables


def test_scope_deletes_only_its_own_tables(spark, new_tables):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        materialize(outer_df)
        run_concurrently(spark, [lambda: materialize(outer_df)])
        assert len(new_tables()) == 3
    assert len(new_tables()) == 1 and outer_df.count() == 3


def test_scope_deletes_tables_on_failure(spark, new_tables):
    with pytest.raises(Stopped), scratch_scope():
        materialize(spark.range(3))
        raise Stopped
    assert not new_tables()


def test_materialized_result_belongs_to_caller_scope(spark, new_tables):
    @materialized
    def filter_even_ids(df):
        return materialize(df).where("id % 2 = 0")

    with scratch_scope():
        assert filter_even_ids(spark.range(6)).count() == 3
        assert len(new_tables()) == 1
    assert not new_tables()


@pytest.mark.parametrize(
    "query",
    [
        archive.repeated_volumes,
        estimates.inspection_sample,
        landing.court_alias_groups,
        pulls.federal_incremental_extract,
    ],
    ids=lambda query: query.__name__,
)
def test_job_retains_only_tables_referenced_by_result(
    spark, sample_dir, new_tables, query
):
    result_df = query(spark, sample_dir)
    assert new_tables() <= {file.parent for file in local_files(result_df)}
    assert result_df.count() > 0
