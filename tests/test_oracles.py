"""Every exact job against its reference SQL, on the clean and the odd tables."""

from __future__ import annotations

import os

import pytest

from downfield.plans import forecast_jobs, game_jobs, landing_jobs, market_jobs, play_jobs, quality_jobs
from downfield.plans import sql as reference_sql
from downfield.streaming import jobs as stream_jobs
from tests.conftest import assert_same_rows, data_dir, duck_for

JOB_MODULES = (play_jobs, game_jobs, forecast_jobs, market_jobs, quality_jobs, landing_jobs, stream_jobs)


def job(name):
    for mod in JOB_MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


CASES = [n for n in reference_sql.names() if job(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = job(name)(spark, path)
    want = duck_for(path).execute(reference_sql.load(name)).df()
    assert_same_rows(got, want)
