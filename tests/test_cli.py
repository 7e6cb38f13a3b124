"""The command-line entry point lists and runs jobs."""

from conftest import data_dir
from tidyrent.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert "top_customers" in listed and "rental_etl_run" in listed
    assert set(listed) == set(available_jobs())


def test_writes_a_job_result(spark, scratch_dir):
    out = f"{scratch_dir}/features"
    assert main(["top_special_features", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() <= 5
