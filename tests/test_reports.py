"""Test business reports on tables small enough to verify by hand, and reconcile totals across reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.analytics import jobs
from fleetlake.plans.jobs import rental_fact_complete, star_rentals
from fleetlake.plans.organize import open_organized
from fleetlake.schema import CLIENTS, LINES, ORDERS
from tests.comparing import assert_same_rows
from tests.made_up import line, order, write_tables


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_earned_revenue_is_prorated_across_months_to_the_cent(spark, tmp_path):
    orders = [
        order(1, start=datetime(2024, 1, 31), days=3, amount=100),
        order(2, start=datetime(2024, 2, 29), days=1, amount=7),
        order(3, start=datetime(2024, 2, 1), days=-4, amount=-2),
    ]
    assert_same_rows(
        jobs.agency_earned_revenue(spark, write_tables(tmp_path, {ORDERS: orders})),
        [
            (1, date(2024, 1, 1), 100, Decimal("33.33"), Decimal("66.67")),
            (1, date(2024, 2, 1), 5, Decimal("71.67"), 0),
        ],
    )


def test_golden_record_has_latest_details_and_revenue_of_all_client_ids(
    spark, tmp_path
):
    # Names, licence numbers and email addresses are synthetic.
    clients = [
        (1, "Ana Lima", 1, "77", "old@x.example", "2020-01-01", "A"),
        (2, "Ana Lima Reis", 1, "77", "new@x.example", "2022-01-01", "A"),
        (3, "", 1, "000", "NEW@x.example", "2023-01-01", "A"),
        (4, "Rui", 1, "000", "", "sem data", "A"),
    ]
    data_dir = write_tables(
        tmp_path, {CLIENTS: clients, ORDERS: [order(1, client=1), order(2, client=3)]}
    )
    assert_same_rows(
        jobs.client_golden_records(spark, data_dir),
        [
            (1, 3, "ana lima reis", "new@x.example", date(2020, 1, 1), 2, 200),
            (4, 1, "rui", None, None, 0, 0),
        ],
    )


def test_day_without_pickups_peaks_at_midnight_and_adjacent_rentals_do_not_overlap(
    spark, tmp_path
):
    noon = {day: datetime(2024, 1, day, 12) for day in (1, 3)}
    tables = {
        ORDERS: [order(1, start=noon[1], days=2), order(2, start=noon[3], days=0.5)],
        LINES: [line(1, 1, "a"), line(2, 1, "b")],
    }
    assert_same_rows(
        jobs.agency_peak_vehicles_out(spark, write_tables(tmp_path, tables)).select(
            "peak_out", "peak_at", "pickups"
        ),
        [(1, noon[1], 1), (1, datetime(2024, 1, 2), 0), (1, datetime(2024, 1, 3), 1)],
    )


def test_complete_fact_reconciles_with_order_revenue_and_rental_fact(
    spark, awkward_dir
):
    complete_fact = rental_fact_complete(spark, awkward_dir)
    orders = open_organized(spark, awkward_dir).read(ORDERS)
    assert total(complete_fact, "valor_total") == pytest.approx(
        float(total(orders, "vl_total"))
    )

    columns = "id_locacao", "id_veiculo", "valor_total"
    matched = complete_fact.where(
        "cliente_conhecido AND veiculo_conhecido AND agencia_conhecida"
    )
    assert_same_rows(
        matched.select(*columns), star_rentals(spark, awkward_dir).select(*columns)
    )
