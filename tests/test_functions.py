from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.money import sum_money, ratio
from fleetlake.functions.text import clean_text, status_label, strict_date
from fleetlake.functions.times import days_between, month_start, seconds_between
from fleetlake.session import session_settings, create_small_df
from tests.comparing import collect_rows


def applied(spark, column_fn, values):
    df = create_small_df(spark, [(value,) for value in values], "text string")
    return dict(collect_rows(df.select("text", column_fn("text"))))


def test_clean_text_lowercases_and_trims_only_ascii_spaces(spark):
    expected = {
        "  São  PAULO ": "são  paulo",
        "\tAna ": "\tana ",
        "JOÃO": "joão",
        " 007": "007",
        "   ": "",
        None: None,
        " " + "É🚗\n" * 20_000: "é🚗\n" * 20_000,
    }
    assert applied(spark, clean_text, expected) == expected


def test_status_label_maps_codes_to_labels(spark):
    expected = {"A": "Ativo", "a": "Ativo", " A": "Ativo", "i  ": "Inativo"}
    expected |= dict.fromkeys(["X", "", "A\t", "AI", None], "Desconhecido")
    assert applied(spark, status_label, expected) == expected


def test_strict_date_parses_only_valid_iso_dates(spark):
    # Synthetic, deliberately malformed dates.
    invalid_dates = [
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "2024-1-5",
        "05/01/2024",
        "20240105",
        "2024",
        "+2024-01-05",
    ]
    invalid_dates += [
        "2024-01-05 10:00:00",
        "2024-01-05T",
        "2024-01-05\n",
        "\t2024-01-05",
        "２０２４-01-05",
        "",
        None,
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "  2024-01-05 ": date(2024, 1, 5),
        **dict.fromkeys(invalid_dates),
    }
    assert applied(spark, strict_date, expected) == expected


@pytest.mark.parametrize(
    ("kind", "days"), [("timestamp_ntz", 1.5), ("timestamp", 1.5), ("date", 1.0)]
)
def test_days_between_supports_date_and_timestamp_types(spark, kind, days):
    start = F.lit("2024-02-28 06:00:00").cast(kind)
    end = F.lit("2024-02-29 18:00:00").cast(kind)
    duration_cols = [
        days_between(start, end),
        days_between(end, start),
        days_between(start, F.lit(None)),
    ]
    assert tuple(spark.range(1).select(*duration_cols).first()) == (days, -days, None)


@pytest.mark.parametrize("year", [1960, 2024])
def test_seconds_between_truncates_inputs_to_whole_seconds(spark, year):
    rows = [(datetime(year, 1, 1, 0, 0, 0, 900_000), datetime(year, 1, 1, 0, 0, 1))]
    df = create_small_df(spark, rows, "start timestamp_ntz, end timestamp_ntz")
    assert df.select(seconds_between("start", "end")).first()[0] == 1


def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark):
    # Daylight saving time started in this zone on that day: clocks jumped from 00:00 to 01:00.
    rows = [(datetime(2017, 10, 1, 0, 30), datetime(2017, 10, 1, 3, 30))]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        df = create_small_df(spark, rows, "start timestamp_ntz, end timestamp_ntz")
        assert collect_rows(
            df.select(seconds_between("start", "end"), month_start("start"))
        ) == [(3 * 3600, date(2017, 10, 1))]


def test_sum_money_defaults_to_zero_and_ratio_requires_positive_denominator(spark):
    df = create_small_df(spark, [(None,)], "amount decimal(10,2)")
    total = sum_money("amount")
    assert collect_rows(
        df.agg(total, ratio(F.lit(1), total), ratio(F.lit(1), total + 4))
    ) == [(Decimal(0), None, 0.25)]
