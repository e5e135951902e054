"""Test that every job with a reference SQL query returns exactly the same result as that query."""

from importlib import import_module
from importlib.resources import files

import pytest
from pyspark.sql import DataFrameWriter

from fleetlake.definitions import load_job_sql
from fleetlake.plans.jobs import lake_full_refresh
from fleetlake.session import session_settings
from tests.comparing import assert_matches_sql, get_physical_plan

DEFINED_JOBS = sorted(
    (package, sql_file.name.removesuffix(".sql"))
    for package in ("plans", "quality", "incremental", "analytics", "maintenance")
    for sql_file in files(f"fleetlake.{package}").joinpath("sql").iterdir()
    if sql_file.name != "organized_tables.sql"
)
VEHICLE_REPORTS = [
    (package, name)
    for package, name in DEFINED_JOBS
    if package != "plans" and "vehicle" in name
]

parametrize_jobs = pytest.mark.parametrize(("package", "name"), DEFINED_JOBS)


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ], plan


@pytest.fixture
def writes_must_scale(monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)


def get_job(package, name):
    return getattr(import_module(f"fleetlake.{package}.jobs"), name)


def check(spark, package, name, data_dir):
    result = get_job(package, name)(spark, data_dir)
    assert_scalable(result)
    assert_matches_sql(result, load_job_sql(package, name), data_dir)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, small_dir, package, name):
    check(spark, package, name, small_dir)


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_across_partitions_in_dst_time_zone(
    spark, spread_out, writes_must_scale, awkward_dir, package, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Australia/Sydney"}):
        check(spark, package, name, awkward_dir)


@pytest.fixture(scope="module")
def awkward_lake(spark, awkward_dir, tmp_path_factory):
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    lake_full_refresh(spark, awkward_dir, lake_dir)
    return lake_dir


@pytest.mark.parametrize(("package", "name"), VEHICLE_REPORTS)
def test_vehicle_reports_match_sql_on_refreshed_lake(
    spark, awkward_dir, awkward_lake, package, name
):
    assert_matches_sql(
        get_job(package, name)(spark, awkward_lake),
        load_job_sql(package, name),
        awkward_dir,
    )


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, package, name):
    check(spark, package, name, empty_dir)
