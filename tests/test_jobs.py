"""The job registry and the command line."""

import pytest

from marketlake.jobs import JOBS, parse_job_args


def test_parse_job_args():
    assert parse_job_args(["n=10", "run_date=2022-07-31", "min_support=0.01"]) == {
        "n": 10, "run_date": "2022-07-31", "min_support": 0.01}
    with pytest.raises(ValueError):
        parse_job_args(["n"])


def test_every_job_takes_spark_and_folder():
    import inspect
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "source_dir"], name
