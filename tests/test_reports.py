import pytest


def test_split_takes_a_caller_predicate(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    from railscope.plans import reports

    is_month = F.col("build_date").rlike(r"^[0-9]{4}-[0-9]{2}$")
    clean, dirty = reports.store_atp_by_build_date_split(spark, sf01, str(tmp_path / "split"), is_clean=is_month)
    whole = reports.atp_by_build_date(spark, sf01).drop("is_clean")
    assert clean.where(~is_month).count() == 0 and dirty.where(is_month).count() == 0
    assert sorted(map(tuple, clean.union(dirty).collect())) == sorted(map(tuple, whole.collect()))
