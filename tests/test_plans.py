"""Check the core jobs' physical plans for column pruning, predicate pushdown and shuffle counts."""

import pytest

from fleetlake import schema
from fleetlake.plans import facts, summaries
from fleetlake.plans.organize import open_organized, organize_orders
from fleetlake.plans.refresh import refresh
from fleetlake.plans.rentals import read_rentals, rentals_with_unmatched_orders
from fleetlake.sources.extracts import ExtractSource
from fleetlake.sources.lake import Lake
from tests.comparing import get_physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def filled(spark, awkward_dir):
    lake = Lake.at(spark)
    refresh(
        ExtractSource(spark, awkward_dir), lake, schema.CORE_TABLES
    ).raise_if_unpublished()
    return lake


def shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


def test_organize_orders_requires_one_shuffle(filled):
    assert shuffles(organize_orders(filled.ingestion.read(schema.ORDERS))) == 1


def test_status_filter_is_pushed_down(filled):
    assert "EqualTo(status,Ativo)" in get_physical_plan(
        summaries.orders_with_status(filled.organization.read(schema.ORDERS))
    )


def test_rentals_shuffle_each_table_once_and_prune_unused_columns(
    spark, awkward_dir, filled
):
    for tables in (filled.organization, open_organized(spark, awkward_dir)):
        amounts = read_rentals(tables).select("nr_placa", "amount")
        assert shuffles(amounts) == 2
        assert "ds_observacao" not in get_physical_plan(
            amounts
        ) and "dt_registro" not in get_physical_plan(amounts)


def test_revenue_fact_reads_only_dimension_keys_without_broadcast(filled):
    dimensions = (
        filled.query.read(name) for name in (schema.DIM_CLIENT, schema.DIM_VEHICLE)
    )
    plan = get_physical_plan(
        facts.revenue_fact(read_rentals(filled.organization), *dimensions)
    )
    assert plan.count("LeftSemi") == 2
    assert (
        "ReadSchema: struct<id_cliente:bigint>" in plan
        and "ReadSchema: struct<id_veiculo:string>" in plan
    )
    assert "Broadcast" not in plan


def test_including_unmatched_orders_adds_no_scan_or_shuffle(filled):
    df = rentals_with_unmatched_orders(
        *map(filled.organization.read, (schema.ORDERS, schema.LINES))
    )
    assert shuffles(df) == get_physical_plan(df).count("FileScan") == 2
