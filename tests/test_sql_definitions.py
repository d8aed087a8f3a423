"""Every job with a SQL definition must return exactly the same rows as that definition."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fenscope.cli import JOBS
from fenscope.plans import sql
from fenscope.runtime import checkpoint
from tests.builders import (
    SMALL_GROUP_SETTINGS,
    assert_same_rows,
    run_sql_definition,
    settings,
)

JOBS_WITH_SQL = [name for name in JOBS if sql.has_definition(name)]

# Jobs that use a different code path when a group is too large for one task.
GROUP_SPLITTING_JOBS = [
    "codominant_species",
    "site_cover_ranks",
    "map_outline_paths",
    "fill_missing_coordinates",
    "site_position_drift",
    "vegetated_area",
    "distance_to_outline",
    "colonisation_distance",
    "vegetation_beds",
    "stream_vegetation_loss",
    "match_misspelt_names",
    "link_reentered_visits",
]


def _submit_selected_jobs(request, test_name: str) -> dict[str, Future]:
    """Run the jobs for a test's selected cases concurrently, since running them serially underutilises Spark."""
    spark = request.getfixturevalue("spark")
    data_dir = request.getfixturevalue("awkward_dir")
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: checkpoint(job(spark, data_dir)), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def whole_runs(request):
    return _submit_selected_jobs(request, "test_on_awkward_rows")


@pytest.fixture(scope="module")
def split_runs(request, spark):
    with settings(spark, SMALL_GROUP_SETTINGS):
        return _submit_selected_jobs(request, "test_with_groups_split_over_tasks")


@pytest.mark.parametrize(
    "name", ["survey_calendar", "dominant_species", "stream_weekly_progress"]
)
def test_matches_sql_in_non_utc_session_time_zone(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert_same_rows(
            JOBS[name](spark, awkward_dir), run_sql_definition(name, awkward_dir)
        )
