"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from fleetlake.analytics import jobs
from fleetlake.definitions import with_shared_ctes
from fleetlake.schema import ORDERS
from tests.comparing import collect_rows, run_sql
from tests.made_up import order, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write orders whose client and amount cardinality far exceeds sketch capacity; one client has a third of them."""

    def get_client_id(i):
        return 0 if i % 3 == 0 else 1 if i % 99 == 1 else 2 if i % 210 == 2 else i

    orders = [
        order(i, get_client_id(i), i % 2, amount=i * 7919 % 90_001)
        for i in range(90_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), {ORDERS: orders})


@pytest.fixture(params=["medium_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(query, data_dir):
    return {
        tuple(key): value
        for *key, value in collect_rows(run_sql(with_shared_ctes(query), data_dir))
    }


def test_approx_distinct_clients_are_within_five_percent(spark, data_dir):
    counts = exact(
        """
        SELECT
            ['agency_month', 'agency', 'month', 'total'][grouping(cd_agencia, month_start) + 1],
            cd_agencia, month_start, count(DISTINCT cd_cliente)
        FROM (SELECT *, date_trunc('month', dt_locacao)::DATE AS month_start FROM rental_orders)
        WHERE cd_cliente IS NOT NULL AND cd_agencia IS NOT NULL AND dt_locacao IS NOT NULL
        GROUP BY CUBE (cd_agencia, month_start)
        HAVING count(*) > 0
        """,
        data_dir,
    )
    estimates = {
        tuple(key): value
        for *key, value in collect_rows(jobs.approx_distinct_clients(spark, data_dir))
    }
    assert estimates == pytest.approx(counts, rel=0.05)


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, data_dir):
    groups = exact(
        """
        SELECT cd_agencia, measure, list(value ORDER BY value)
        FROM (
            SELECT
                cd_agencia, vl_total::DOUBLE AS amount, qt_dias AS days,
                date_diff('second', dt_locacao, dt_registro) / 3600 AS delay_hours
            FROM rental_orders
        ) UNPIVOT (value FOR measure IN (amount, days, delay_hours))
        GROUP BY ALL
        """,
        data_dir,
    )
    estimates = collect_rows(jobs.approx_order_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for agency, measure, count, *quantiles in estimates:
        values = groups[agency, measure]
        tolerance = 0.005 * count + 1
        assert count == len(values) and quantiles == sorted(quantiles)
        for fraction, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dir):
    counts = exact(
        """
        SELECT column_name, value, [count(*), (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT]
        FROM (
            SELECT COLUMNS('^cd_')::VARCHAR FROM loc_pedido_locacao
            UNION ALL BY NAME
            SELECT lower(trim(nr_placa, ' ')) AS nr_placa FROM loc_item_locacao
        ) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
        GROUP BY column_name, value
        """,
        data_dir,
    )
    reported = {
        (column, value): rest
        for column, value, *rest in collect_rows(
            jobs.approx_hot_join_keys(spark, data_dir)
        )
    }
    assert reported.keys() >= {
        key for key, (count, total) in counts.items() if count >= 0.01 * total
    }
    for key, (estimate, value_count) in reported.items():
        count, total = counts[key]
        assert (
            value_count == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )
