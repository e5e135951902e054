"""Tests for ingestion, organization, publishing and full refresh, using tables small enough to verify by hand."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from fleetlake import schema
from fleetlake.incremental.jobs import merge_order_changes
from fleetlake.incremental.loads import IncrementalTable
from fleetlake.plans import facts, jobs, publish
from fleetlake.plans.inventory import build_inventory
from fleetlake.plans.organize import (
    clean,
    open_organized,
    organize_table,
    organize_vehicles,
)
from fleetlake.plans.refresh import ATTEMPT_LABEL, refresh
from fleetlake.plans.rentals import (
    SHORT_ORDER_MAX_LINE_NUMBER,
    VehicleJoinMode,
    open_rentals,
    read_rentals,
    rentals_by_numeric_plate_match,
)
from fleetlake.plans.run import Run, RunFailed, Status
from fleetlake.quality.jobs import verify_ingestion
from fleetlake.schema import CLIENTS, CORE_TABLES, LINES, ORDERS, VEHICLES
from fleetlake.session import create_small_df
from fleetlake.sources.extracts import ExtractSource
from tests.comparing import (
    assert_same_rows,
    data_files,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import change, make_client, line, order, vehicle, write_tables

TABLES = {
    ORDERS: [
        order(1, amount=300),
        order(1, amount=300),
        order(2, agency=None, days=-0.5, amount=None),
        order(3, agency=99, status="i"),
        order(4, client=99),
    ],
    LINES: [
        line(1, 1, "ABC1D23"),
        line(1, 2, " abc1d23"),
        line(1, 3, "XYZ9A87"),
        line(1, 4, "UNK0N00"),
        line(1, 5, None),
        *(line(order_number, 1, "ABC1D23") for order_number in (2, 3, 4, 5)),
    ],
    CLIENTS: [make_client(1, "Bia", kind=2), make_client(1, "Ana", kind=None)],
    VEHICLES: [
        vehicle("ABC1D23", model=2),
        vehicle("abc1d23 ", model=1),
        vehicle("XYZ9A87"),
    ],
    schema.AGENCIES: [(1, "Centro", 10), (1, "Centro", 10)],
    schema.CITIES: [(10, "Vila", 5)],
}


class FaultySource:
    """Source wrapper that simulates read failures for the given tables and drops the given columns."""

    def __init__(self, source, tables=(), columns=()):
        self.source = source
        self.tables = tables
        self.columns = columns

    def read(self, name):
        if name in self.tables:
            raise ConnectionError("the source went away")
        return self.source.read(name).drop(*self.columns)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("extracts"), TABLES)


def test_ingestion_copies_tables_exactly_and_continues_past_missing_tables(
    spark, awkward_dir, tmp_path
):
    first_report, second_report = (
        collect_rows(jobs.ingest_source_tables(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_report == second_report
    assert [name for name, *_ in first_report] == list(schema.SOURCE_TABLES)
    for name, outcome, row_count, column_count, error in first_report:
        if name in CORE_TABLES:
            source_df = ExtractSource(spark, awkward_dir).read(name)
            ingested_df = spark.read.parquet(f"{tmp_path}/ingestion/{name}")
            assert (outcome, row_count, column_count, error) == (
                "written",
                source_df.count(),
                len(source_df.columns),
                None,
            )
            assert ingested_df.dtypes == source_df.dtypes
            assert_same_rows(ingested_df, source_df)
        else:
            assert (outcome, row_count, column_count) == ("failed", None, None)
            assert name in error


def test_clean_infers_rules_from_table_schema(spark):
    schema_ddl = "Data_Fim timestamp_ntz, data_lote int, `nm.cor` string, status string, status_pago string, qt int"
    df = create_small_df(
        spark, [(datetime(2024, 5, 6, 7), 20240506, " AZUL ", " i", "A", 3)], schema_ddl
    )
    assert_same_rows(clean(df), [(date(2024, 5, 6), None, "azul", "Inativo", "a", 3)])


def test_organize_table_deduplicates_normalized_rows_and_keeps_conflicts(spark):
    df = create_small_df(
        spark,
        [(1, "Ana"), (1, " ANA"), (1, "Bia"), (2, None), (2, None)],
        "code int, name string",
    )
    assert_same_rows(organize_table(df), [(1, "ana"), (1, "bia"), (2, None)])


def test_vehicle_model_join_avoids_fan_out_and_column_name_collisions(spark):
    vehicles_df = create_small_df(
        spark,
        [("P1", 1, "A"), ("P2", 9, "A")],
        "nr_placa string, cd_Modelo int, status string",
    )
    conflicting_rows = [(1, "Zeta", "I"), (1, "Alfa", "X")]
    models_df = create_small_df(
        spark, conflicting_rows, "cd_Modelo bigint, nm_modelo string, status string"
    )
    organized_df = organize_vehicles(vehicles_df, models_df)
    assert organized_df.columns == [
        "nr_placa",
        "cd_Modelo",
        "status",
        "nm_modelo",
        "modelo_status",
    ]
    assert_same_rows(
        organized_df,
        [("p1", 1, "Ativo", "alfa", "Desconhecido"), ("p2", 9, "Ativo", None, None)],
    )


def test_revenue_fact_splits_order_amount_and_assigns_full_days_to_each_plate(
    spark, data_dir
):
    assert_same_rows(
        jobs.star_revenue(spark, data_dir),
        [(1, "abc1d23", 200.0, 3.5), (1, "xyz9a87", 100.0, 2.0)],
    )


def test_performance_fact_keeps_separate_rows_for_null_and_unknown_agencies(
    spark, data_dir
):
    fact_df = jobs.star_vehicle_performance(spark, data_dir).where(
        "id_veiculo = 'abc1d23'"
    )
    assert_same_rows(
        fact_df.select(
            "id_agencia",
            "quantidade_locacoes",
            "total_receita",
            "nome_cidade",
            "id_estado",
        ),
        [
            (1, 2, 200.0, "vila", None),
            (None, 1, None, None, None),
            (None, 1, 100.0, None, None),
        ],
    )


def test_read_rentals_avoids_collect_set_for_orders_with_many_lines(spark, tmp_path):
    plate_count = SHORT_ORDER_MAX_LINE_NUMBER * 2
    lines = [
        line(1, item, f"P{item % plate_count}") for item in range(plate_count + 50)
    ] + [line(2, 1, "P1")]
    data_dir = write_tables(
        tmp_path, {ORDERS: [order(1, amount=plate_count), order(2)], LINES: lines}
    )
    rentals_df = read_rentals(open_organized(spark, data_dir))
    assert_same_rows(
        rentals_df.groupBy("nr_pedido", "amount").count(),
        [(1, 1.0, plate_count), (2, 100.0, 1)],
    )
    assert "collect_set" not in get_physical_plan(rentals_df)


@pytest.mark.parametrize(
    ("job", "datasets"),
    [
        (
            jobs.star_revenue,
            {"dim_tempo", "dim_cliente", "dim_veiculo", "fato_receita"},
        ),
        (
            jobs.star_rentals,
            {
                "dim_localizacao",
                "dim_cliente",
                "dim_veiculo",
                "dim_agencia",
                "fato_locacao",
            },
        ),
        (
            jobs.star_vehicle_performance,
            {
                "dim_localizacao",
                "dim_veiculo",
                "dim_agencia",
                "fato_desempenho_veiculo",
            },
        ),
    ],
)
def test_star_schema_job_output_matches_full_refresh(
    spark, data_dir, refreshed, tmp_path, job, datasets
):
    job(spark, data_dir, str(tmp_path))
    assert {path.name for path in (tmp_path / "query").glob("[a-z]*")} == datasets
    for name in datasets:
        assert_same_rows(
            *(
                spark.read.parquet(f"{root}/query/{name}")
                for root in (tmp_path, refreshed)
            )
        )


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    """Run a full refresh twice, check that the results match and return the lake directory."""
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    first_run_rows = collect_rows(jobs.lake_full_refresh(spark, data_dir, lake_dir))
    assert_same_rows(jobs.lake_full_refresh(spark, data_dir, lake_dir), first_run_rows)
    return lake_dir


def test_jobs_return_same_rows_from_lake_and_extracts(spark, data_dir, refreshed):
    for job in (jobs.client_order_lines, jobs.dim_vehicle, jobs.layer_schema_report):
        assert_same_rows(job(spark, refreshed), job(spark, data_dir))


def test_publishing_from_lake_preserves_merged_changes(spark, tmp_path):
    tables = {
        ORDERS: [order(1), order(2)],
        schema.ORDER_CHANGES: [change(1, "U", order(2, status="I"))],
    }
    lake_dir = str(tmp_path / "lake")
    merged_df = merge_order_changes(spark, write_tables(tmp_path, tables), lake_dir)
    active_df = jobs.active_orders(spark, lake_dir, lake_dir)
    assert active_df.columns == merged_df.columns
    assert_same_rows(active_df.select("nr_pedido"), [(1,)])


def test_open_rentals_reuses_materialized_rentals_until_orders_change(
    spark, data_dir, tmp_path, lake
):
    refresh(
        ExtractSource(spark, data_dir),
        lake,
        CORE_TABLES,
        [*publish.REVENUE_STAR, *publish.PERFORMANCE_STAR],
    )
    materialized_df = open_rentals(spark, str(tmp_path / "lake"))
    assert "Join" not in get_physical_plan(materialized_df)
    assert_same_rows(
        materialized_df, open_rentals(spark, data_dir).select(materialized_df.columns)
    )

    deletes = [change(number, "D", order(number)) for number in (1, 2, 3)]
    merge_order_changes(
        spark,
        write_tables(tmp_path, {schema.ORDER_CHANGES: deletes}),
        str(tmp_path / "lake"),
    )
    assert_same_rows(
        open_rentals(spark, str(tmp_path / "lake")).select("nr_pedido"), [(4,)]
    )


def test_partially_organized_lake_falls_back_to_ingested_tables_without_load_run(
    spark, data_dir, tmp_path, lake
):
    lake_dir = str(tmp_path / "lake")
    jobs.organize_clients(spark, data_dir, lake_dir)
    IncrementalTable(lake.ingestion).load(ExtractSource(spark, data_dir).read(ORDERS))
    assert_same_rows(
        open_organized(spark, lake_dir).read(ORDERS),
        open_organized(spark, data_dir).read(ORDERS),
    )


def test_revenue_fact_supports_legacy_numeric_join_of_order_number_to_plate(
    spark, tmp_path
):
    tables = {
        ORDERS: [order(7), order(8)],
        CLIENTS: [make_client(1)],
        VEHICLES: [vehicle("007"), vehicle("ABC1D23")],
    }
    data_dir = write_tables(tmp_path, tables)
    matched_df = rentals_by_numeric_plate_match(
        *map(open_organized(spark, data_dir).read, (ORDERS, VEHICLES))
    )
    fact_df = facts.revenue_fact(
        matched_df, jobs.dim_client(spark, data_dir), jobs.dim_vehicle(spark, data_dir)
    )
    assert_same_rows(fact_df, [(1, "007", 100.0, 2.0)])


def test_star_schema_supports_legacy_join_key_compared_as_string(spark, tmp_path):
    tables = {
        ORDERS: [order(7), order(8)],
        CLIENTS: [make_client(1)],
        VEHICLES: list(map(vehicle, ["7", "08", "ABC1D23"])),
    }
    fact_df = jobs.star_revenue(
        spark, write_tables(tmp_path, tables), link=VehicleJoinMode.ORDER_NUMBER
    )
    assert_same_rows(fact_df, [(1, "7", 100.0, 2.0)])


def create_extract_subset(tables, data_dir, target_dir):
    for table in tables:
        shutil.copy(f"{data_dir}/{table}.parquet", target_dir)
    return str(target_dir)


@pytest.mark.parametrize(
    ("star", "own"),
    [
        (jobs.star_revenue, [schema.CLIENT_TYPES]),
        (jobs.star_rentals, [schema.AGENCIES, schema.CITIES, schema.STATES]),
    ],
)
def test_star_schema_fails_without_required_tables_and_warns_without_optional_lookups(
    spark, data_dir, tmp_path, star, own
):
    with pytest.raises(RunFailed, match=own[0]):
        star(
            spark,
            create_extract_subset(
                [ORDERS, LINES, CLIENTS, VEHICLES], data_dir, tmp_path
            ),
        )
    with pytest.warns(UserWarning, match="was written, but .* is missing"):
        assert_same_rows(
            star(spark, create_extract_subset(own, data_dir, tmp_path)),
            star(spark, data_dir),
        )


def test_refresh_publishes_all_datasets_before_raising_for_missing_employees_table(
    spark, data_dir, tmp_path, lake
):
    source_dir = create_extract_subset(
        set(CORE_TABLES) - {schema.EMPLOYEES}, data_dir, tmp_path
    )
    with pytest.raises(RunFailed, match=schema.EMPLOYEES) as exc_info:
        jobs.lake_full_refresh(spark, source_dir, str(tmp_path / "lake"))
    assert {outcome.dataset for outcome in exc_info.value.outcomes} == {
        schema.EMPLOYEES
    }
    assert all(lake.query.has(dataset.name) for dataset in publish.ALL_DATASETS)


def test_verify_ingestion_detects_mismatch_and_rejects_lake_as_its_own_source(
    spark, data_dir, tmp_path, lake
):
    lake_dir = str(tmp_path / "lake")
    lake.ingestion.overwrite(
        CLIENTS, ExtractSource(spark, data_dir).read(CLIENTS).limit(1)
    )
    assert [
        row[0]
        for row in verify_ingestion(spark, data_dir, lake_dir).collect()
        if not row.same_rows
    ] == [CLIENTS]
    with pytest.raises(FileNotFoundError, match="No extract"):
        verify_ingestion(spark, lake_dir, lake_dir)


def test_active_orders_status_filter_is_configurable(spark, data_dir):
    assert_same_rows(
        jobs.active_orders(spark, data_dir, status="Inativo").select("nr_pedido"),
        [(3,)],
    )
    with pytest.raises(RunFailed, match="never 'A'"):
        jobs.active_orders(spark, data_dir, status="A")


def test_missing_client_type_column_skips_only_clients_per_type(spark, data_dir, lake):
    run = Run()
    organized = FaultySource(open_organized(spark, data_dir), columns=["cd_tp_cliente"])
    outcomes = publish.publish(run, organized, lake.query, publish.SUMMARY_DATASETS)
    assert [outcome.status for outcome in outcomes] == [
        Status.SKIPPED,
        Status.WRITTEN,
        Status.WRITTEN,
        Status.WRITTEN,
    ]
    run.raise_for_failures()


def test_query_layer_totals_exclude_skipped_dataset(spark, data_dir, tmp_path):
    ExtractSource(spark, data_dir).read(CLIENTS).drop("cd_tp_cliente").write.parquet(
        f"{tmp_path}/{CLIENTS}.parquet"
    )
    totals_df = jobs.publish_query_layer(
        spark, create_extract_subset([ORDERS, LINES], data_dir, tmp_path)
    )
    assert_same_rows(
        totals_df,
        jobs.publish_query_layer(spark, data_dir).where(
            f"dataset != '{schema.CLIENTS_PER_TYPE}'"
        ),
    )


def test_failed_table_blocks_only_downstream_datasets_until_refresh_resumes(
    spark, data_dir, lake
):
    source = ExtractSource(spark, data_dir)
    refresh(source, lake, CORE_TABLES).raise_if_unpublished()
    revenue_files_before = data_files(lake.query.path(schema.REVENUE_FACT))

    failed_run = refresh(
        FaultySource(source, tables=[CLIENTS]), lake, CORE_TABLES, resume=True
    )
    blocked_datasets = {
        "dim_cliente",
        "fato_receita",
        "fato_locacao",
        "loc_cliente_aggregated",
        "loc_cliente_joined",
    }
    assert (failed_run.number, failed_run.attempt) == (2, 1)
    assert {outcome.dataset for outcome in failed_run.unpublished} == blocked_datasets
    assert data_files(lake.query.path(schema.REVENUE_FACT)) == revenue_files_before
    with pytest.raises(RunFailed, match="the source went away"):
        failed_run.raise_if_unpublished()

    performance_files_before = data_files(lake.query.path(schema.PERFORMANCE_FACT))
    resumed_run = refresh(source, lake, CORE_TABLES, resume=True)
    assert (resumed_run.number, resumed_run.attempt, resumed_run.unpublished) == (
        2,
        2,
        [],
    )
    assert {
        outcome.dataset
        for outcome in resumed_run.outcomes
        if outcome.status is Status.WRITTEN
    } == {CLIENTS, *blocked_datasets}
    assert (
        data_files(lake.query.path(schema.PERFORMANCE_FACT)) == performance_files_before
    )
    assert lake.query.record(schema.REVENUE_FACT).labels[ATTEMPT_LABEL] == 2


def test_inventory_lists_all_dataset_directories_and_counts_only_data_files(
    spark, lake
):
    lake.ingestion.overwrite("plain", spark.range(0, 10, 1, 2))
    lake.ingestion.overwrite("plain", spark.range(0, 6, 1, 3))
    external_df = spark.range(0, 4, 1, 1).selectExpr("id", "id % 2 AS odd")
    external_df.write.parquet(lake.query.path("foreign"), partitionBy="odd")
    spark.range(9).write.parquet(f"{lake.query.path('foreign')}/_temporary/0")
    Path(lake.organization.path("bare")).mkdir(parents=True)

    def get_total_bytes(directory, pattern):
        return sum(file.stat().st_size for file in Path(directory).glob(pattern))

    assert_same_rows(
        build_inventory(lake),
        [
            (
                "ingestion",
                "plain",
                6,
                3,
                get_total_bytes(lake.ingestion.path("plain"), "*.parquet"),
            ),
            ("organization", "bare", 0, 0, 0),
            (
                "query",
                "foreign",
                4,
                2,
                get_total_bytes(lake.query.path("foreign"), "odd=*/*.parquet"),
            ),
        ],
    )
