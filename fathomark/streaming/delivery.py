"""Streaming jobs for orders and their line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from fathomark.sources.keyed_table import KeyedTable
from fathomark.sources.workspace import materialize
from fathomark.streaming.runner import StreamJob, apply_batches

_DEMAND_SCHEMA = "zip bigint, min_distance double, total_quantity bigint"
# Until an order's header arrives, `customer_id` is null and the row totals its pending line items.
_ORDERS_SCHEMA = "order_id bigint, customer_id bigint, n_lines bigint, quantity bigint"


def track_demand(
    orders: DataFrame,
    details: DataFrame,
    distance_table: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain demand per ZIP code in `distance_table`.

    Order headers and line items may arrive in any order. The state is the `orders` table, with one
    row per order, which buffers line item totals only until their header arrives. Each micro-batch
    adds its newly matched quantities to their ZIP codes.
    """
    spark = orders.sparkSession
    demand = KeyedTable(spark, f"{output_dir}/demand", _DEMAND_SCHEMA, ["zip"])
    order_state = KeyedTable(
        spark,
        f"{output_dir}/orders",
        _ORDERS_SCHEMA,
        ["order_id"],
        "order_id DIV 4194304",
    )
    distances = distance_table.selectExpr(
        "customer_id", "zip", "distance AS min_distance"
    )
    distances = materialize(distances)
    line_items = details.selectExpr("order_id", "1L AS n_lines", "quantity")
    events = orders.select("order_id", "customer_id").unionByName(
        line_items, allowMissingColumns=True
    )
    demand_aggs = [
        F.min("min_distance").alias("min_distance"),
        F.sum("total_quantity").alias("total_quantity"),
    ]

    def upsert(batch: DataFrame, batch_no: int) -> None:
        updated_orders = materialize(_aggregate_by_order(batch))
        if order_state.exists():
            stored_orders = order_state.read(only=updated_orders.select("order_id"))
            updated_orders = materialize(
                _aggregate_by_order(stored_orders.unionByName(updated_orders))
            )
        # Commit demand first: if the job stops between the two commits, the replayed batch
        # sees the same order state.
        if not demand.has_batch(batch_no):
            matched = updated_orders.dropna(subset=["customer_id", "n_lines"]).groupBy(
                "customer_id"
            )
            customer_totals = matched.agg(F.sum("quantity").alias("total_quantity"))
            demand_delta = (
                customer_totals.join(distances, "customer_id")
                .groupBy("zip")
                .agg(*demand_aggs)
            )
            demand.accumulate(demand_delta, demand_aggs, batch_no=batch_no)
        pending_totals = {
            c: when(isnull("customer_id"), col(c)) for c in ("n_lines", "quantity")
        }
        order_state.upsert(
            updated_orders.withColumns(pending_totals), batch_no=batch_no
        )

    return StreamJob(
        apply_batches(events, order_state, upsert, interval).queries, demand.read
    )


def _aggregate_by_order(df: DataFrame) -> DataFrame:
    return df.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("quantity").alias("quantity"),
    )
