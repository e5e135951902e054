"""Tests for file extracts and for the JDBC source, using an embedded in-process Derby database."""

import uuid

import pytest
from pyspark.sql import functions as F
from fleetlake.schema import LINES, ORDERS, STREAM_SCHEMAS
from fleetlake.sources.extracts import ExtractSource
from tests.comparing import assert_same_rows


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_extracts_in_other_formats_match_parquet(
    spark, small_dir, tmp_path, file_format
):
    orders = ExtractSource(spark, small_dir).read(ORDERS)
    options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "NULL",
    }
    orders.write.save(str(tmp_path / ORDERS), file_format, **options)
    assert_same_rows(
        ExtractSource(spark, tmp_path, file_format, STREAM_SCHEMAS, options).read(
            ORDERS
        ),
        orders,
    )
