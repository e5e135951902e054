"""Ingestion with schema evolution for tables whose schema drifts between deliveries."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from fleetlake.sources.lake import Layer

DELIVERY_COLUMN = "delivery"
SCHEMA_CHANGES_LABEL = "schema_changes"

# Minimum precision the Parquet reader requires to read each integer type as a decimal.
INTEGER_PRECISION = {"tinyint": 10, "smallint": 10, "int": 10, "bigint": 20}
WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


@dataclass(frozen=True)
class SchemaChange:
    """A column difference between a delivery and the table: ``added``, ``missing``, ``widened`` or ``refused``."""

    column: str
    kind: str
    stored_type: str | None
    delivered_type: str | None


class IncompatibleSchemaError(ValueError):
    """Raised when a delivery has an incompatible column type. Nothing is written; later deliveries can still load."""

    def __init__(self, number: int, incompatible_changes: list[SchemaChange]):
        messages = (
            f"{change.column} is {change.delivered_type}, not {change.stored_type}"
            for change in incompatible_changes
        )
        super().__init__(f"Delivery {number} is refused: {'; '.join(messages)}")
        self.misfits = incompatible_changes


def write_delivery(
    layer: Layer, table: str, df: DataFrame, number: int
) -> list[SchemaChange]:
    """Write ``df`` to delivery partition ``number``, overwriting it on redelivery, and return the schema changes.

    Columns are matched by lowercase name, and missing columns are filled with nulls. Earlier files are never rewritten:
    the table schema and its changes are committed with the data, and all files are read using that schema.
    """
    df = df.toDF(*map(str.lower, df.columns))
    if len({*df.columns, DELIVERY_COLUMN}) <= len(df.columns):
        raise ValueError(
            f"Delivery {number} names a column twice, or has one named {DELIVERY_COLUMN}"
        )
    metadata = layer.recover(table)
    if layer.has(table) and not (metadata and metadata.partition_by == DELIVERY_COLUMN):
        raise ValueError(f"{table} is not stored by delivery")
    stored = {
        field.name: field.dataType
        for field in (metadata.schema if metadata else ())
        if field.name != DELIVERY_COLUMN
    }
    delivered = {field.name: field.dataType for field in df.schema}

    schema_changes = list(_diff_schemas(stored, delivered))
    if incompatible_changes := [
        change for change in schema_changes if change.kind == "refused"
    ]:
        raise IncompatibleSchemaError(number, incompatible_changes)
    columns = [
        (
            df[f"`{name}`"]
            if name in delivered
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type in (stored | delivered).items()
    ]
    schema_history = [
        *(metadata.labels.get(SCHEMA_CHANGES_LABEL, ()) if metadata else ())
    ]
    schema_history += [
        {DELIVERY_COLUMN: number, **vars(change)} for change in schema_changes
    ]
    output = df.select(*columns, F.lit(number).alias(DELIVERY_COLUMN))
    layer.overwrite_partitions(
        table,
        output,
        DELIVERY_COLUMN,
        [str(number)],
        {SCHEMA_CHANGES_LABEL: schema_history},
    )
    return schema_changes


def _diff_schemas(
    stored: dict[str, DataType], delivered: dict[str, DataType]
) -> Iterator[SchemaChange]:
    for name in stored | delivered:
        old, new = (
            schema[name].simpleString() if name in schema else None
            for schema in (stored, delivered)
        )
        if old is None or new is None:
            yield SchemaChange(name, "missing" if old else "added", old, new)
        elif old != new:
            yield SchemaChange(
                name,
                (
                    "widened"
                    if _is_type_widening(stored[name], delivered[name])
                    else "refused"
                ),
                old,
                new,
            )


def _is_type_widening(old: DataType, new: DataType) -> bool:
    if isinstance(new, DecimalType) and old.simpleString() in INTEGER_PRECISION:
        old = DecimalType(INTEGER_PRECISION[old.simpleString()], 0)
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale >= old.scale
            and new.precision - new.scale >= old.precision - old.scale
        )
    return new.simpleString() in WIDER_TYPES.get(old.simpleString(), ())
