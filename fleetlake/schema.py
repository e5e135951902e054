"""Names, keys and relationships of the rental database and of the datasets published from it."""

from typing import NamedTuple

ORDERS = "loc_pedido_locacao"
LINES = "loc_item_locacao"
ORDER_CHANGES = "loc_pedido_alteracao"
CLIENTS = "loc_cliente"
CLIENT_TYPES = "loc_tp_cliente"
VEHICLES = "loc_veiculo"
MODELS = "loc_modelo"
MAKERS = "loc_fabricante"
EMPLOYEES = "loc_funcionario"
AGENCIES = "loc_agencia"
CITIES = "loc_cidade"
STATES = "loc_estado"

# Every table of the rental database; all are copied to the ingestion layer.
SOURCE_TABLES = (
    "loc_age_bco",
    AGENCIES,
    "loc_banco",
    "loc_cargo",
    CITIES,
    CLIENTS,
    "loc_cor",
    "loc_depto",
    STATES,
    MAKERS,
    "loc_fone_cliente",
    EMPLOYEES,
    "loc_grupo",
    LINES,
    MODELS,
    "loc_operadora",
    ORDERS,
    "loc_proprietario",
    "loc_tp_automovel",
    CLIENT_TYPES,
    "loc_tp_combustivel",
    VEHICLES,
)

# Business key of each table with a known schema. The source does not enforce these keys.
KEYS = {
    ORDERS: ("nr_pedido",),
    LINES: ("nr_pedido", "nr_item"),
    CLIENTS: ("cd_cliente",),
    VEHICLES: ("nr_placa",),
    EMPLOYEES: ("cd_funcionario",),
    MODELS: ("cd_modelo",),
    MAKERS: ("cd_fabricante",),
    CLIENT_TYPES: ("cd_tp_cliente",),
    AGENCIES: ("cd_agencia",),
    CITIES: ("cd_cidade",),
    STATES: ("cd_estado",),
}
CORE_TABLES = tuple(KEYS)

# Tables promoted to the organization layer.
ORGANIZED_TABLES = (*CORE_TABLES, "loc_tp_automovel", "loc_tp_combustivel")


class ForeignKey(NamedTuple):
    """A column in ``child`` that references the column of the same name in ``parent``."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey(ORDERS, "cd_cliente", CLIENTS),
    ForeignKey(ORDERS, "cd_agencia", AGENCIES),
    ForeignKey(ORDERS, "cd_funcionario", EMPLOYEES),
    ForeignKey(LINES, "nr_pedido", ORDERS),
    ForeignKey(LINES, "nr_placa", VEHICLES),
    ForeignKey(CLIENTS, "cd_tp_cliente", CLIENT_TYPES),
    ForeignKey(VEHICLES, "cd_modelo", MODELS),
    ForeignKey(MODELS, "cd_fabricante", MAKERS),
    ForeignKey(AGENCIES, "cd_cidade", CITIES),
    ForeignKey(CITIES, "cd_estado", STATES),
)

# Explicit schemas for the tables that can be read as file streams.
STREAM_SCHEMAS = {
    ORDERS: (
        "nr_pedido bigint, cd_cliente bigint, cd_agencia bigint, dt_locacao timestamp_ntz, dt_entrega timestamp_ntz, "
        "vl_total decimal(10,2), status string, cd_funcionario bigint, dt_registro timestamp_ntz"
    ),
    LINES: "nr_pedido bigint, nr_item int, nr_placa string, vl_diaria decimal(10,2), ds_observacao string",
    ORDER_CHANGES: (
        "nr_alteracao bigint, nr_pedido bigint, tp_operacao string, dt_alteracao timestamp_ntz, cd_cliente bigint, "
        "cd_agencia bigint, dt_locacao timestamp_ntz, dt_entrega timestamp_ntz, vl_total decimal(10,2), status string"
    ),
}

# Schemas for optional lookup tables, used to create an empty DataFrame when one is missing.
LOOKUP_SCHEMAS = {
    CLIENT_TYPES: "cd_tp_cliente bigint, nm_tp_cliente string",
    MODELS: "cd_modelo bigint, nm_modelo string, cd_fabricante bigint, status string",
    MAKERS: "cd_fabricante bigint, nm_fabricante string",
}

# Query layer datasets.
DIM_TIME = "dim_tempo"
DIM_CLIENT = "dim_cliente"
DIM_VEHICLE = "dim_veiculo"
DIM_LOCATION = "dim_localizacao"
DIM_AGENCY = "dim_agencia"
RENTAL_BRIDGE = "ponte_pedido_veiculo"
REVENUE_FACT = "fato_receita"
RENTAL_FACT = "fato_locacao"
PERFORMANCE_FACT = "fato_desempenho_veiculo"
CLIENTS_PER_TYPE = "loc_cliente_aggregated"
CLIENT_LINES = "loc_cliente_joined"
FILTERED_ORDERS = "loc_pedido_locacao_filtered"
CALCULATED_ORDERS = "loc_pedido_locacao_calculated"
