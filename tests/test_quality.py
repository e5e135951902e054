"""Test data quality checks on tables small enough to verify by hand."""

from datetime import date, datetime

import pytest

from fleetlake.plans.organize import open_organized, open_raw
from fleetlake.quality import jobs
from fleetlake.quality.orders import screen_orders
from fleetlake.schema import EMPLOYEES, LINES, ORDER_CHANGES, ORDERS
from fleetlake.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import change, line, order, write_tables


@pytest.fixture
def triples(spark):
    return lambda *rows: create_small_df(spark, rows, "key int, one int, other int")


def test_audit_validates_each_change_against_previous_version(spark, tmp_path):
    changes = [
        change(1, "U", order(1, amount=None)),
        change(2, "U", order(1, amount=5)),
        change(3, "I", order(1, amount=5), at=datetime(2024, 1, 31)),
        change(4, "D", order(1)),
        change(5, "D", order(1)),
        change(6, "I", order(1)),
        change(7, "U", order(2)),
    ]
    data_dir = write_tables(
        tmp_path, {ORDERS: [order(1, amount=None)] * 2, ORDER_CHANGES: changes * 2}
    )
    assert_same_rows(
        jobs.change_log_audit(spark, data_dir),
        [
            (1, 1, "U", "changes_nothing"),
            (3, 1, "I", "insert_of_present_order,changes_nothing,clock_runs_backwards"),
            (5, 1, "D", "delete_of_absent_order"),
            (7, 2, "U", "update_of_absent_order"),
        ],
    )


def test_orders_on_employee_hire_and_termination_dates_are_valid(spark, tmp_path):
    tables = {
        ORDERS: [
            order(day, start=datetime(2024, 1, day, 23)) for day in (9, 10, 11, 12)
        ],
        EMPLOYEES: [(7, None, 1, None, "2024-01-10", "2024-01-11", "I")],
    }
    assert_same_rows(
        jobs.orders_outside_lifetimes(spark, write_tables(tmp_path, tables)),
        [
            (9, date(2024, 1, 9), "before_employee_was_hired"),
            (12, date(2024, 1, 12), "after_employee_left"),
        ],
    )


def test_adjacent_rentals_are_not_double_bookings(spark, tmp_path):
    periods = {1: (1, 9), 2: (2, 1), 3: (3, 1), 4: (10, 1), 5: (5, 0)}
    tables = {
        ORDERS: [
            order(order_id, start=datetime(2024, 1, day), days=days)
            for order_id, (day, days) in periods.items()
        ],
        LINES: [
            line(order_id, item, "ABC1D23") for order_id in periods for item in (1, 2)
        ],
    }
    double_bookings = jobs.vehicle_double_bookings(
        spark, write_tables(tmp_path, tables)
    )
    assert_same_rows(
        double_bookings.select("nr_pedido", "overlap_count"), [(1, 2), (2, 1), (3, 1)]
    )


def test_every_order_is_accepted_or_quarantined_and_reasons_are_counted(
    spark, awkward_dir, lake
):
    orders = open_raw(spark, awkward_dir).read(ORDERS)
    result = screen_orders(
        orders, open_organized(spark, awkward_dir), lake.organization
    )

    assert_same_rows(
        result.accepted.unionByName(result.quarantined.drop("reasons")),
        orders.distinct(),
    )
    all_reasons = [
        reason
        for (reasons,) in collect_rows(result.quarantined.select("reasons"))
        for reason in reasons.split(",")
    ]
    assert result.orders_per_reason == {
        reason: all_reasons.count(reason) for reason in set(all_reasons)
    }
