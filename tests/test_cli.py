import pytest

from fleetlake.cli import DB_PASSWORD_ENV_VAR, main
from fleetlake.definitions import load_job_sql
from fleetlake.schema import AGENCIES, CLIENTS, CORE_TABLES, LINES, ORDERS, VEHICLES
from tests.comparing import assert_matches_sql, data_files
from tests.made_up import make_client, line, order, vehicle, write_rows, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_run_and_merge_commands(spark, awkward_dir, tmp_path, capsys):
    lake_dir = str(tmp_path / "lake")
    report_dir = str(tmp_path / "report")
    assert main(["refresh", "--extracts", awkward_dir, "--lake", lake_dir]) == 0
    assert (
        "written organization/loc_pedido_locacao: 150 rows" in capsys.readouterr().out
    )

    assert (
        main(
            [
                "run",
                "revenue_by_client_type",
                "--data",
                lake_dir,
                "--output",
                report_dir,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(report_dir),
        load_job_sql("analytics", "revenue_by_client_type"),
        awkward_dir,
    )

    assert main(["run", "layer_inventory", "--data", lake_dir]) == 0
    assert "fato_desempenho_veiculo" in capsys.readouterr().out

    assert main(["merge", "--extracts", awkward_dir, "--lake", lake_dir]) == 0
    merged_df = spark.read.parquet(f"{lake_dir}/organization/{ORDERS}").drop(
        "recording_month"
    )
    assert_matches_sql(
        merged_df, load_job_sql("incremental", "merge_order_changes"), awkward_dir
    )


def test_layers_can_be_run_individually_and_verified(
    spark, awkward_dir, tmp_path, capsys
):
    lake_args = ["--lake", str(tmp_path / "lake")]
    table_args = ["--tables", *CORE_TABLES]
    assert main(["publish", *lake_args]) == 1
    assert main(["ingest", "--extracts", awkward_dir, *lake_args, *table_args]) == 0
    assert main(["organize", *lake_args, *table_args]) == 0
    assert main(["publish", *lake_args, "--only", "revenue"]) == 0
    fact_df = spark.read.parquet(f"{tmp_path}/lake/query/fato_receita")
    assert_matches_sql(fact_df, load_job_sql("plans", "star_revenue"), awkward_dir)

    assert main(["verify", "--extracts", awkward_dir, *lake_args]) == 0
    assert (
        main(
            [
                "verify",
                "--extracts",
                write_tables(tmp_path, {ORDERS: [order(1)]}),
                *lake_args,
            ]
        )
        == 1
    )
    assert f"differs {ORDERS}: 187 of 1 rows" in capsys.readouterr().out


def test_update_backfill_and_maintenance_commands(spark, tmp_path, capsys):
    tables = {
        ORDERS: [order(1)],
        LINES: [line(1, 1, "a")],
        CLIENTS: [make_client(1)],
        VEHICLES: [vehicle("a")],
    }
    source_args = [
        "--extracts",
        write_tables(tmp_path / "source", tables | {AGENCIES: [(1, "Centro", 1)]}),
    ]
    steps = [
        (["update", *source_args], 0, "Update 1 took"),
        (["update", *source_args], 0, "Nothing new"),
        (["backfill", "--since", "2020-01-01"], 0, "Rewrote 1 months"),
        (
            ["audit", "--extracts", write_tables(tmp_path / "empty", {})],
            1,
            "too many lost_orders",
        ),
        (["compact", "organization", LINES], 0, "Compacted"),
        (
            ["versions", "organization", LINES, "--restore", "1", "--keep", "0"],
            0,
            "current 1\nexpired 2",
        ),
        (
            ["erase", "--clients", f"{source_args[1]}/{CLIENTS}.parquet"],
            0,
            "erased  query/dim_cliente",
        ),
    ]
    for command, exit_code, message in steps:
        assert main([*command, "--lake", str(tmp_path / "lake")]) == exit_code
        assert message in capsys.readouterr().out


def test_jobs_accept_parameters_and_fact_upsert_is_idempotent(
    spark, awkward_dir, tmp_path
):
    data_args = ["--data", awkward_dir]
    report_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "run",
                "orders_as_of",
                *data_args,
                "--output",
                report_dir,
                "--set",
                "moment=2000-01-01",
            ]
        )
        == 0
    )
    assert spark.read.parquet(report_dir).isEmpty()
    with pytest.raises(SystemExit, match="no parameter cutoff"):
        main(["run", "orders_as_of", *data_args, "--set", "cutoff=2000-01-01"])

    def upsert_and_list_files():
        assert (
            main(
                [
                    "run",
                    "revenue_fact_upsert",
                    *data_args,
                    "--lake",
                    str(tmp_path / "lake"),
                ]
            )
            == 0
        )
        return data_files(tmp_path / "lake")

    assert upsert_and_list_files() == upsert_and_list_files()


def test_incomplete_refresh_returns_nonzero_exit_code(tmp_path, capsys):
    assert (
        main(
            [
                "refresh",
                "--extracts",
                str(tmp_path / "nowhere"),
                "--lake",
                str(tmp_path / "lake"),
            ]
        )
        == 1
    )
    assert "skipped query/fato_receita" in capsys.readouterr().out


def test_second_load_finds_no_new_data(awkward_dir, tmp_path, capsys):
    for message in ("Run 1 added", "Nothing new"):
        assert main(["load", "--extracts", awkward_dir, "--lake", str(tmp_path)]) == 0
        assert message in capsys.readouterr().out


def test_stream_stops_after_processing_available_data(spark, tmp_path):
    write_rows(tmp_path / ORDERS / "0.parquet", ORDERS, [order(1), order(1), order(2)])
    assert (
        main(
            [
                "stream",
                "organize_orders",
                "--landing",
                str(tmp_path),
                "--lake",
                f"{tmp_path}/lake",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/lake/organization/{ORDERS}").count() == 2


def test_database_source_requires_password_env_var(tmp_path, monkeypatch):
    monkeypatch.delenv(DB_PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=DB_PASSWORD_ENV_VAR):
        main(["refresh", "--mysql", "db.example", "rentals", "--lake", str(tmp_path)])


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "star_revenue: Build the revenue star" in capsys.readouterr().out
