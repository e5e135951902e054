"""Test data builders for small rental tables. All names, licences, addresses and corrupted strings are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetlake import schema

CODE = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
AMOUNT = pa.decimal128(10, 2)
ORDER_STATE = {
    "cd_cliente": CODE,
    "cd_agencia": CODE,
    "dt_locacao": TIME,
    "dt_entrega": TIME,
    "vl_total": AMOUNT,
    "status": TEXT,
}
COLUMNS = {
    schema.ORDERS: {
        "nr_pedido": CODE,
        **ORDER_STATE,
        "cd_funcionario": CODE,
        "dt_registro": TIME,
    },
    schema.LINES: {
        "nr_pedido": CODE,
        "nr_item": pa.int32(),
        "nr_placa": TEXT,
        "vl_diaria": AMOUNT,
        "ds_observacao": TEXT,
    },
    schema.ORDER_CHANGES: {
        "nr_alteracao": CODE,
        "nr_pedido": CODE,
        "tp_operacao": TEXT,
        "dt_alteracao": TIME,
        **ORDER_STATE,
    },
    schema.CLIENTS: {
        "cd_cliente": CODE,
        "nm_cliente": TEXT,
        "cd_tp_cliente": CODE,
        "nr_habilitacao": TEXT,
        "ds_email": TEXT,
        "data_cadastro": TEXT,
        "status": TEXT,
    },
    schema.VEHICLES: {
        "nr_placa": TEXT,
        "cd_modelo": CODE,
        "tp_automovel": TEXT,
        "tp_combustivel": TEXT,
        "data_aquisicao": TEXT,
        "status": TEXT,
    },
    schema.EMPLOYEES: {
        "cd_funcionario": CODE,
        "nm_funcionario": TEXT,
        "cd_agencia": CODE,
        "cd_gerente": CODE,
        "data_admissao": TEXT,
        "data_desligamento": TEXT,
        "status": TEXT,
    },
    schema.MODELS: {
        "cd_modelo": CODE,
        "nm_modelo": TEXT,
        "cd_fabricante": CODE,
        "status": TEXT,
    },
    schema.MAKERS: {"cd_fabricante": CODE, "nm_fabricante": TEXT},
    schema.CLIENT_TYPES: {"cd_tp_cliente": CODE, "nm_tp_cliente": TEXT},
    schema.AGENCIES: {"cd_agencia": CODE, "nm_agencia": TEXT, "cd_cidade": CODE},
    schema.CITIES: {"cd_cidade": CODE, "nm_cidade": TEXT, "cd_estado": CODE},
    schema.STATES: {"cd_estado": CODE, "nm_estado": TEXT, "sigla_estado": TEXT},
}

STATUSES = ["A", "A", "A", "I", "I", "a", " A", "i  ", "X", "", "A\t", "Ativo"]
NAMES = ["Ana", " ANA ", "João", "João", " Érica", "Zé\t", "", "  ", "🚗 Çé", "Ａla"]
DATE_TEXTS = [
    "2020-02-29",
    "2021-03-04",
    " 2023-01-05 ",
    "2024-08-01",
    "2023-02-30",
    "0000-00-00",
    "2021-3-4",
]
DATE_TEXTS += [
    "04/03/2021",
    "20210304",
    "2021-03-04 09:30:00",
    "2021-03-04\n",
    "\t2021-03-04",
    "",
    "sem data",
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "100.00",
        "100.00",
        "50.00",
        "200.00",
        "33.33",
        "0.00",
        "-80.10",
        "9999.99",
    )
]

# Generated timestamps cluster around month ends, year ends and a leap day.
ANCHORS = [
    datetime(2022, 12, 28),
    datetime(2023, 12, 29),
    datetime(2024, 2, 26),
    datetime(2024, 9, 27),
]


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write rows of one table, as tuples in column order, to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write an extract of every table and return the directory. Tables not in ``tables`` are written empty."""
    for table in COLUMNS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def order(
    number: int,
    client: int | None = 1,
    agency: int | None = 1,
    start: datetime | None = datetime(2024, 1, 10),
    days: float = 2,
    amount: int | None = 100,
    status: str | None = "A",
    recorded: datetime = datetime(2024, 1, 10),
) -> tuple:
    end = start and start + timedelta(days=days)
    return (
        number,
        client,
        agency,
        start,
        end,
        None if amount is None else Decimal(amount),
        status,
        7,
        recorded,
    )


def line(
    number: int, item: int, plate: str | None, daily_rate: int | None = 50
) -> tuple:
    return (
        number,
        item,
        plate,
        None if daily_rate is None else Decimal(daily_rate),
        None,
    )


def change(
    sequence: int, operation: str, order_row: tuple, at: datetime = datetime(2024, 2, 1)
) -> tuple:
    """Build a CDC record that upserts or deletes the order in ``order_row``."""
    return (
        sequence,
        order_row[0],
        operation,
        at,
        *([None] * len(ORDER_STATE) if operation == "D" else order_row[1:7]),
    )


def make_client(
    code: int, name: str | None = "Ana", kind: int | None = 1, licence=None, email=None
) -> tuple:
    return code, name, kind, licence, email, "2020-01-01", "A"


def vehicle(plate: str, model: int | None = 1, body: str | None = "Hatch") -> tuple:
    return plate, model, body, "Flex", "2020-01-01", "A"


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables with many nulls, duplicates, conflicts, orphans, ties and cycles."""
    rng = random.Random(seed)

    def pick_or_null(values: Sequence):
        return None if rng.random() < 0.1 else rng.choice(values)

    def random_timestamp() -> datetime:
        return rng.choice(ANCHORS) + timedelta(hours=12 * rng.randrange(24))

    def random_plate() -> str:
        text = rng.choice(
            ["AAA0A00"] * 6 + [f"BBB{number}C00" for number in range(14)] + ["7", ""]
        )
        return rng.choice([text, text.lower(), f" {text} ", text, f"{text}\t"])

    def random_order_state() -> tuple:
        start = random_timestamp()
        end = start + timedelta(
            hours=rng.choice([-24, 0, 12, 24, 24, 48, 72, 24 * 7, 24 * 70])
        )
        client_code = pick_or_null([1] * 8 + list(range(24)))
        return (
            client_code,
            pick_or_null(range(6)),
            pick_or_null([start]),
            pick_or_null([end]),
            pick_or_null(AMOUNTS),
            pick_or_null(STATUSES),
        )

    def random_change(sequence: int) -> tuple:
        operation = rng.choice(["U", "U", "U", "I", "D", "d"])
        after_image = (
            [None] * len(ORDER_STATE)
            if operation == "D" and sequence % 2
            else random_order_state()
        )
        return (
            sequence,
            rng.choice([5] * 40 + list(range(90, 170))),
            operation,
            random_timestamp(),
            *after_image,
        )

    def random_client(code: int) -> tuple:
        licence = pick_or_null(
            [
                "",
                "000",
                " 007",
                "007",
                "shared",
                *(f"0{number}" for number in range(1, 40)),
            ]
        )
        email = pick_or_null(
            [
                "",
                "shared",
                "A@X.EXAMPLE",
                *(f"{letter}@x.example" for letter in "abcdefghijklmnopqrstuv"),
            ]
        )
        return (
            code,
            pick_or_null(NAMES),
            pick_or_null(range(4)),
            licence,
            email,
            pick_or_null(DATE_TEXTS),
            pick_or_null(STATUSES),
        )

    def random_employee(code: int) -> tuple:
        dates = pick_or_null(DATE_TEXTS), pick_or_null(DATE_TEXTS)
        return (
            code,
            pick_or_null(NAMES),
            pick_or_null(range(6)),
            pick_or_null(range(27)),
            *dates,
            pick_or_null(STATUSES),
        )

    def random_vehicle() -> tuple:
        body_and_fuel = pick_or_null(["Hatch", "HATCH ", "Sedã"]), pick_or_null(
            ["Flex", "Diesel"]
        )
        return (
            random_plate(),
            pick_or_null(range(9)),
            *body_and_fuel,
            pick_or_null(DATE_TEXTS),
            pick_or_null(STATUSES),
        )

    tables_to_duplicate = {
        schema.ORDERS: [
            (number, *random_order_state(), pick_or_null(range(27)), random_timestamp())
            for number in range(150)
        ],
        schema.LINES: [
            (
                number,
                item,
                pick_or_null([random_plate()]),
                pick_or_null(AMOUNTS),
                pick_or_null(NAMES),
            )
            for number in range(160)
            for item in range(1, rng.choice([1, 2, 2, 2, 3, 4, 8]))
        ],
        schema.ORDER_CHANGES: [random_change(sequence) for sequence in range(-5, 140)],
        schema.CLIENTS: [random_client(rng.randrange(22)) for _ in range(32)],
        schema.VEHICLES: [random_vehicle() for _ in range(28)] + [vehicle("ZZZ9Z99")],
        schema.EMPLOYEES: [random_employee(code) for code in range(25)],
        schema.MODELS: [
            (
                rng.randrange(7),
                pick_or_null(NAMES),
                pick_or_null(range(4)),
                pick_or_null(STATUSES),
            )
            for _ in range(12)
        ],
        schema.AGENCIES: [
            (code, pick_or_null(NAMES), pick_or_null(range(5))) for code in range(5)
        ],
        schema.CITIES: [
            (code, pick_or_null(NAMES), pick_or_null(range(3))) for code in range(4)
        ],
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 4)
        for name, rows in tables_to_duplicate.items()
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        schema.MAKERS: [(code, pick_or_null(NAMES)) for code in range(3)],
        schema.CLIENT_TYPES: [(code, pick_or_null(NAMES)) for code in range(3)],
        schema.STATES: [
            (code, pick_or_null(NAMES), pick_or_null([" XA", "xb"]))
            for code in range(2)
        ],
    }
