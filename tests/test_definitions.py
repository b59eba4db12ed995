"""Check that every job with an exact result matches its reference SQL."""

import pytest

from tapeworks.jobs.definitions import all_jobs, list_sql_jobs
from tests.comparing import assert_matches_reference

JOBS = all_jobs()


def matches_definition(spark, data_dir):
    return lambda job: assert_matches_reference(
        JOBS[job](spark, data_dir), job, data_dir
    )


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_on_sample_data(spark, sample_data, side_by_side, job):
    side_by_side(matches_definition(spark, sample_data("0.001")))


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_on_edge_cases_with_hot_keys_split(
    spark, awkward_data, as_if_large, side_by_side, job
):
    side_by_side(matches_definition(spark, awkward_data))


@pytest.mark.parametrize("job", sorted(JOBS))
def test_empty_input_returns_no_rows(spark, empty_data, side_by_side, job):
    def assert_empty_result(job):
        assert JOBS[job](spark, empty_data).collect() == []

    side_by_side(assert_empty_result)
