"""Key checks on raw tables: duplicates, conflicts, referential integrity and join coverage.

Match counts come from per-key aggregates rather than row-level joins, so a hot key reduces to a single row.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.money import sum_or_zero
from fleetlake.functions.text import clean_text, normalize_key, concat_matching_names
from fleetlake.operators.relational import union_all
from fleetlake.plans.organize import organize_table
from fleetlake.schema import (
    CLIENTS,
    CORE_TABLES,
    FOREIGN_KEYS,
    KEYS,
    LINES,
    MODELS,
    ORDERS,
    VEHICLES,
    ForeignKey,
)
from fleetlake.sources.tables import Tables

TableColumn = tuple[str, str]

# Left and right side of each audited join. The first two come from legacy reports and join on unrelated keys.
AUDITED_JOINS: Mapping[str, tuple[TableColumn, TableColumn]] = {
    "order_as_plate": ((ORDERS, "nr_pedido"), (VEHICLES, "nr_placa")),
    "client_as_order": ((CLIENTS, "cd_cliente"), (LINES, "nr_pedido")),
    "order_to_line": ((ORDERS, "nr_pedido"), (LINES, "nr_pedido")),
    "line_to_vehicle": ((LINES, "nr_placa"), (VEHICLES, "nr_placa")),
    "order_to_client": ((ORDERS, "cd_cliente"), (CLIENTS, "cd_cliente")),
}


def duplicate_rows(
    raw_source: Tables, tables: Iterable[str] = CORE_TABLES
) -> DataFrame:
    """Count each table's total rows, distinct rows, distinct rows after text cleaning, and distinct keys."""

    def count_rows(name: str) -> DataFrame:
        df = raw_source.read(name)
        cleaned_columns = {
            column: clean_text(column) if dtype == "string" else F.col(column)
            for column, dtype in df.dtypes
        }
        raw_counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
        cleaned_counts = raw_counts.groupBy(
            *(expr.alias(column) for column, expr in cleaned_columns.items())
        ).agg(F.sum("_copies").alias("_copies"), F.count("*").alias("_spellings"))
        return cleaned_counts.agg(
            F.lit(name).alias("table_name"),
            sum_or_zero("_copies").alias("raw_rows"),
            sum_or_zero("_spellings").alias("distinct_rows"),
            F.count("*").alias("cleaned_rows"),
            F.count_distinct(F.struct(*KEYS[name])).alias("distinct_keys"),
        )

    return union_all(map(count_rows, tables))


def conflicting_keys(
    raw_source: Tables, tables: Iterable[str] = (CLIENTS, VEHICLES, MODELS)
) -> DataFrame:
    """Return keys that have multiple distinct rows after cleaning, along with the conflicting columns."""

    def has_conflict(column: str) -> Column:
        partly_null = F.count(column).between(1, F.count("*") - 1)
        return partly_null | (F.min(column) != F.max(column))

    def find_conflicts(name: str) -> DataFrame:
        df = organize_table(raw_source.read(name))
        key_columns = KEYS[name]
        conflict_flags = {
            column: has_conflict(column)
            for column in sorted(df.columns)
            if column not in key_columns
        }
        return (
            df.groupBy(*key_columns)
            .agg(
                F.count("*").alias("versions"),
                concat_matching_names(conflict_flags).alias("differing_columns"),
            )
            .where(F.col("versions") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.concat_ws(",", *key_columns).alias("key_value"),
                "versions",
                "differing_columns",
            )
        )

    return union_all(map(find_conflicts, tables))


def orphan_references(
    raw_source: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return foreign key values that are null or missing from the parent table, with the raw row count of each."""
    tables = {
        name: raw_source.read(name)
        for name in {table for key in foreign_keys for table in (key.child, key.parent)}
    }

    def extract_key_values(name: str) -> DataFrame:
        """Extract the table's values for every foreign key where it is the child or parent, in a single scan."""
        key_structs = [
            F.struct(
                F.lit(index).alias("number"),
                normalize_key(key.column).alias("value"),
                F.lit(is_parent).alias("is_parent"),
            )
            for index, key in enumerate(foreign_keys)
            for table, is_parent in ((key.child, False), (key.parent, True))
            if table == name
        ]
        return tables[name].select(F.inline(F.array(*key_structs)))

    return (
        union_all(map(extract_key_values, sorted(tables)))
        .groupBy("number", "value")
        .agg(
            F.count_if(~F.col("is_parent")).alias("row_count"),
            F.bool_or("is_parent").alias("has_parent"),
        )
        .where(
            (F.col("row_count") > 0) & (F.col("value").isNull() | ~F.col("has_parent"))
        )
        .select(
            F.get(F.lit([key.child for key in foreign_keys]), "number").alias(
                "child_table"
            ),
            F.get(F.lit([key.column for key in foreign_keys]), "number").alias(
                "child_column"
            ),
            F.col("value").alias("missing_value"),
            "row_count",
        )
    )


def join_key_audit(
    raw_source: Tables,
    joins: Mapping[str, tuple[TableColumn, TableColumn]] = AUDITED_JOINS,
) -> DataFrame:
    """Report each join's left, matched and joined row counts, and its maximum fan-out per left row."""
    sides = list(dict.fromkeys(side for pair in joins.values() for side in pair))
    tables = {name: raw_source.read(name) for name in {table for table, _ in sides}}
    key_values = union_all(
        tables[table].select(
            normalize_key(column).alias("value"), F.lit(index).alias("side")
        )
        for index, (table, column) in enumerate(sides)
    )
    key_counts = key_values.groupBy("value").agg(
        *(
            F.count_if(F.col("side") == index).alias(f"rows_{index}")
            for index in range(len(sides))
        )
    )

    def build_join_metrics(name: str, left: TableColumn, right: TableColumn) -> Column:
        left_count = F.col(f"rows_{sides.index(left)}")
        right_count = F.col(f"rows_{sides.index(right)}")
        is_match = F.col("value").isNotNull() & (left_count > 0) & (right_count > 0)
        return F.struct(
            F.lit(name).alias("join_name"),
            sum_or_zero(left_count).alias("left_rows"),
            sum_or_zero(F.when(is_match, left_count)).alias("matched_rows"),
            sum_or_zero(F.when(is_match, left_count * right_count)).alias(
                "joined_rows"
            ),
            F.coalesce(F.max(F.when(is_match, right_count)), F.lit(0)).alias(
                "max_matches"
            ),
        )

    join_metrics = F.array(
        *(
            build_join_metrics(name, left, right)
            for name, (left, right) in joins.items()
        )
    )
    return key_counts.agg(join_metrics.alias("audits")).select(F.inline("audits"))
