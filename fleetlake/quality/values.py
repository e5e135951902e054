"""Value-level checks on raw tables: column profiles and values that cleaning would reject."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.money import sum_or_zero
from fleetlake.functions.text import UNKNOWN, status_label, strict_date
from fleetlake.operators.relational import union_all
from fleetlake.plans.organize import CleaningRule, get_cleaning_rule
from fleetlake.schema import CLIENTS, EMPLOYEES, LINES, MODELS, ORDERS, VEHICLES
from fleetlake.session import create_small_df
from fleetlake.sources.tables import Tables


def rejected_values(
    raw_source: Tables,
    tables: Iterable[str] = (ORDERS, CLIENTS, VEHICLES, EMPLOYEES, MODELS),
) -> DataFrame:
    """Return the raw status codes that would map to unknown and the raw date strings that would parse to null.

    ``share`` is the fraction of the table's raw rows with that value. Every table must have a status or date column.
    """

    def count_rejected_values(name: str) -> DataFrame:
        df = raw_source.read(name)
        checked_columns = [
            field.name
            for field in df.schema
            if get_cleaning_rule(field) in (CleaningRule.STATUS, CleaningRule.DATE)
        ]
        is_rejected = F.when(
            F.col("column_name") == "status", status_label("raw_value") == UNKNOWN
        ).otherwise(strict_date("raw_value").isNull())
        return (
            df.unpivot(
                [],
                [F.col(column).cast("string") for column in checked_columns],
                "column_name",
                "raw_value",
            )
            .where(F.col("raw_value").isNotNull() & is_rejected)
            .groupBy(F.lit(name).alias("table_name"), "column_name", "raw_value")
            .agg(F.count("*").alias("row_count"))
            .withColumn("share", F.col("row_count") / df.agg(F.count("*")).scalar())
        )

    return union_all(map(count_rejected_values, tables))


def column_profile(
    raw_source: Tables, tables: Iterable[str] = (ORDERS, LINES, CLIENTS, VEHICLES)
) -> DataFrame:
    """Profile each column: row, null, exact distinct and top-value counts, plus blanks and max length for strings."""
    return union_all(_profile_table(name, raw_source.read(name)) for name in tables)


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    """Profile all columns in a single scan, using one grouping set per column to preserve its data type."""
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    grouping_column = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in df.columns)
    )
    string_value = F.coalesce(*string_columns, F.lit(None).cast("string"))
    value_counts = (
        df.groupingSets([[column] for column in df.columns], *df.columns)
        .agg(grouping_column.alias("_column"), F.count("*").alias("_rows"))
        .select(
            F.col("_column").alias("column_name"),
            F.col("_rows").alias("rows"),
            F.greatest(F.lit(False), *map(F.isnotnull, df.columns)).alias("is_value"),
            (F.trim(string_value) == "").alias("is_blank"),
            F.length(string_value).alias("length"),
        )
    )
    # Add a placeholder row per column so empty tables are still reported. These rows do not affect the counts.
    placeholder_df = create_small_df(
        df.sparkSession, [(column,) for column in df.columns], "column_name string"
    )
    row_count = F.col("rows")
    is_not_null = F.col("is_value")
    return (
        value_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(F.lit(name).alias("table_name"), "column_name")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(~is_not_null, row_count)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.coalesce(F.max(F.when(is_not_null, row_count)), F.lit(0)).alias(
                "top_count"
            ),
            F.when(
                F.col("column_name").isin(string_columns),
                sum_or_zero(F.when(F.col("is_blank"), row_count)),
            ).alias("blank_count"),
            F.max("length").alias("max_length"),
        )
    )
