"""Streaming jobs for orders and order lines, deduplicated across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.money import MONEY
from fleetlake.functions.text import clean_text
from fleetlake.functions.times import hours_between
from fleetlake.incremental.changes import append_new_orders
from fleetlake.operators.relational import min_per_key, lookup, make_key_prefilter
from fleetlake.plans.organize import clean, organize_table, with_rental_measures
from fleetlake.plans.rentals import rentals
from fleetlake.schema import KEYS, LINES, ORDERS
from fleetlake.session import create_small_df, materialize, staged_briefly
from fleetlake.sources.lake import Layer
from fleetlake.sources.partitioned import KeyedDataset, Partitioning
from fleetlake.streaming import runner
from fleetlake.streaming.runner import BATCH_COLUMN, BATCH_LABEL, StreamOptions

CLIENT_LINES = "loc_cliente_itens"
KNOWN_ORDERS = "known_orders"
WAITING_LINES = "waiting_lines"

# An order is late if it is recorded more than this many hours after its pick-up.
LATE_AFTER_HOURS = 24

VEHICLE_TOTALS_SCHEMA = (
    "id_veiculo string, quantidade_locacoes bigint, total_dias_locados double, total_receita double, "
    "media_receita_por_locacao double, ultima_locacao timestamp_ntz, locacoes_com_valor bigint"
)


def organize_orders(
    landing_dir: str, organization_layer: Layer, options: StreamOptions
) -> StreamingQuery:
    """Append each incoming order to the organized orders table exactly once.

    Orders are deduplicated against the table itself, so refreshes and merges may write to it between stream runs.
    """
    orders = runner.read_landing_stream(
        organization_layer.spark, landing_dir, ORDERS, options
    )
    organization_layer.declare(ORDERS, with_rental_measures(clean(orders)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_orders(
            organization_layer,
            with_rental_measures(organize_table(batch_df)),
            {BATCH_LABEL: batch_id},
        )

    return runner.start(
        orders.writeStream.foreachBatch(process_batch),
        organization_layer,
        ORDERS,
        options,
    )


def daily_revenue_table(query_layer: Layer) -> KeyedDataset:
    """Return the dataset of order counts and revenue per agency and pick-up day."""
    by_year = Partitioning("ano", lambda: F.year("rental_day"))
    return KeyedDataset(
        query_layer, "receita_diaria_agencia", ("cd_agencia", "rental_day"), by_year
    )


def track_daily_revenue(
    landing_dir: str, query_layer: Layer, options: StreamOptions
) -> StreamingQuery:
    """Incrementally update ``daily_revenue_table``, adding late-arriving orders to their pick-up day."""
    order_metrics = (
        runner.read_landing_stream(query_layer.spark, landing_dir, ORDERS, options)
        .where(F.col("dt_locacao").isNotNull())
        .select("nr_pedido", "cd_agencia", "dt_locacao", "dt_registro", "vl_total")
        .transform(runner.first_arrivals, "nr_pedido")
        .select(
            "cd_agencia",
            F.to_date("dt_locacao").alias("rental_day"),
            F.lit(1).cast("long").alias("order_count"),
            F.col("vl_total").cast(MONEY).alias("revenue"),
            (hours_between("dt_locacao", "dt_registro") > LATE_AFTER_HOURS)
            .cast("long")
            .alias("late_orders"),
        )
    )
    table = daily_revenue_table(query_layer)
    table.declare(order_metrics)
    return runner.maintain_running_totals(order_metrics, _daily_totals, table, options)


def _daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cd_agencia", "rental_day").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("late_orders").alias("late_orders"),
    )


def read_client_lines(query_layer: Layer) -> DataFrame:
    """Read the order lines that ``join_client_lines`` has matched so far."""
    return query_layer.read(CLIENT_LINES).drop(BATCH_COLUMN)


def join_client_lines(
    order_landing_dir: str,
    line_landing_dir: str,
    clients: DataFrame,
    query_layer: Layer,
    options: StreamOptions,
) -> StreamingQuery:
    """Append each line of a known client's order to ``CLIENT_LINES`` once both the line and the order have arrived.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every row in executor state, with all
    lines of an order in one task. Instead, orders and unmatched lines are stored in the lake, and each micro-batch
    prefilters them by its order numbers. The organized ``clients`` are materialized once each time the query starts.
    """
    orders = runner.read_landing_stream(
        query_layer.spark, order_landing_dir, ORDERS, options
    ).select("nr_pedido", "cd_cliente", "dt_locacao")
    lines = runner.read_landing_stream(
        query_layer.spark, line_landing_dir, LINES, options
    ).select(
        "nr_pedido", "nr_item", clean_text("nr_placa").alias("nr_placa"), "vl_diaria"
    )
    # After the union, order rows are identified by a null line number.
    combined = runner.first_arrivals(
        lines.unionByName(orders, allowMissingColumns=True), "nr_pedido", "nr_item"
    )
    client_types = materialize(min_per_key(clients, "cd_cliente", "cd_tp_cliente"))
    state = query_layer.hidden("state")
    is_line = F.col("nr_item").isNotNull()

    def with_client_type(matched_lines: DataFrame) -> DataFrame:
        enriched = lookup(matched_lines, client_types, "cd_cliente")
        return enriched.select(
            "nr_pedido",
            "nr_item",
            "cd_cliente",
            "cd_tp_cliente",
            "dt_locacao",
            *lines.columns[2:],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged_briefly(batch_df, query_layer.spark) as rows:
            # Pending lines are committed last, so a batch retried before that commit produces the same matches.
            if runner.has_batch(state, WAITING_LINES, batch_id):
                return
            new_orders = rows.where(~is_line)
            new_lines = rows.where(is_line).select(lines.columns)
            if not runner.has_batch(state, KNOWN_ORDERS, batch_id):
                state.amend(
                    KNOWN_ORDERS,
                    new_orders,
                    ["nr_pedido"],
                    labels={BATCH_LABEL: batch_id},
                )
            prefilter = make_key_prefilter(rows, "nr_pedido")
            known_orders = prefilter(state.read_growing(KNOWN_ORDERS)).withColumn(
                "found", F.lit(True)
            )
            pending_lines = prefilter(state.read(WAITING_LINES)).withColumn(
                "waited", F.lit(True)
            )
            candidate_lines = new_lines.withColumn("waited", F.lit(False)).unionByName(
                pending_lines
            )
            write_join_results(
                lookup(candidate_lines, known_orders, "nr_pedido", "left"), batch_id
            )

    def write_join_results(joined: DataFrame, batch_id: int) -> None:
        matched = F.col("found").isNotNull()
        pending = F.col("waited")
        with staged_briefly(
            joined.where(matched | ~pending), query_layer.spark
        ) as rows:
            runner.store_batch(
                query_layer,
                CLIENT_LINES,
                batch_id,
                with_client_type(rows.where(matched)),
            )
            state.amend(
                WAITING_LINES,
                rows.where(~matched),
                KEYS[LINES],
                rows.where(pending),
                {BATCH_LABEL: batch_id},
            )

    metadata = state.declare(KNOWN_ORDERS, orders.schema)
    if metadata.deltas and BATCH_LABEL not in metadata.labels:
        # Deltas written without a batch ID may contain duplicate orders from a retried batch.
        state.overwrite(KNOWN_ORDERS, state.read(KNOWN_ORDERS).sort("nr_pedido"))
    state.declare(WAITING_LINES, lines.schema)
    query_layer.declare(
        CLIENT_LINES,
        with_client_type(query_layer.spark.createDataFrame([], combined.schema)).schema,
    )
    return runner.start(
        combined.writeStream.foreachBatch(process_batch),
        query_layer,
        CLIENT_LINES,
        options,
    )


def vehicle_totals_table(query_layer: Layer, fleet_size: int = 0) -> KeyedDataset:
    """Return the dataset of rentals, days and revenue per vehicle. The average divides by ``locacoes_com_valor``."""
    return KeyedDataset.in_buckets(
        query_layer, "desempenho_veiculo_atual", ("id_veiculo",), fleet_size, fewest=8
    )


def track_vehicle_totals(
    landing_dir: str,
    lines: DataFrame,
    vehicles: DataFrame,
    table: KeyedDataset,
    options: StreamOptions,
) -> StreamingQuery:
    """Incrementally update a ``vehicle_totals_table``. The organized ``lines`` and ``vehicles`` are static tables.

    Each micro-batch prefilters the lines by its order numbers, using Parquet statistics for data skipping.
    """

    def compute_increments(orders: DataFrame) -> DataFrame:
        candidate_lines = lines.transform(make_key_prefilter(orders, "nr_pedido"))
        rental_metrics = rentals(with_rental_measures(orders), candidate_lines).select(
            F.col("nr_placa").alias("id_veiculo"),
            F.lit(1).alias("quantidade_locacoes"),
            F.col("qt_dias").alias("total_dias_locados"),
            F.col("amount").alias("total_receita"),
            F.col("dt_locacao").alias("ultima_locacao"),
            F.isnotnull("amount").cast("int").alias("locacoes_com_valor"),
        )
        return lookup(
            _vehicle_totals(rental_metrics), vehicle_ids, "id_veiculo", "left_semi"
        )

    spark = table.layer.spark
    vehicle_ids = materialize(
        vehicles.select(F.col("nr_placa").alias("id_veiculo")).distinct()
    )
    table.declare(create_small_df(spark, [], VEHICLE_TOTALS_SCHEMA))
    new_orders = (
        runner.read_landing_stream(spark, landing_dir, ORDERS, options)
        .select("nr_pedido", "dt_locacao", "dt_entrega", "vl_total")
        .transform(runner.first_arrivals, "nr_pedido")
    )
    return runner.maintain_running_totals(
        new_orders, _vehicle_totals, table, options, compute_increments
    )


def _vehicle_totals(rows: DataFrame) -> DataFrame:
    sum_columns = ("quantidade_locacoes", "total_dias_locados", "total_receita")
    return rows.groupBy("id_veiculo").agg(
        *(F.sum(column).alias(column) for column in sum_columns),
        F.try_divide(F.sum("total_receita"), F.sum("locacoes_com_valor")).alias(
            "media_receita_por_locacao"
        ),
        F.max("ultima_locacao").alias("ultima_locacao"),
        F.sum("locacoes_com_valor").alias("locacoes_com_valor"),
    )
