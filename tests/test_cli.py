"""The command line lists jobs and stores a job's result in a new folder."""

import pytest

from railscope.__main__ import main
from railscope.plans.registry import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    assert "atp_by_bureau" in listed and "live_fault_counters" in listed


def test_run_stores_the_result_and_refuses_an_existing_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "atp_by_type")
    assert main(["run", "atp_by_type", "--root", sf001, "--out", out, "--conf", "spark.sql.shuffle.partitions=8"]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns[:3] == ["atp_type", "data_all", "all_error"]
    assert stored.count() == JOBS["atp_by_type"](spark, sf001).count()
    with pytest.raises(Exception):
        main(["run", "atp_by_type", "--root", sf001, "--out", out])


def test_jdbc_url_needs_a_table(sf001):
    with pytest.raises(SystemExit):
        main(["run", "atp_by_type", "--root", sf001, "--jdbc-url", "jdbc:derby:memory:x;create=true"])
