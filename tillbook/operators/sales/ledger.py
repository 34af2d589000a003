"""The cleaned sales ledger, and monthly totals after each cleaning stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.numeric import MONEY, from_cents, sum_or_zero
from tillbook.functions.temporal import month_start
from tillbook.operators.common.frames import union_all
from tillbook.operators.ingest.change_log import upserts
from tillbook.operators.ingest.changes import DELETE, UPSERT
from tillbook.operators.ingest.conforming import conformed_lines
from tillbook.operators.products.pricing import with_price_as_of
from tillbook.sources.conversion import to_typed

STAGES = ("delivered", "corrected", "deduplicated", "redated", "repriced")


def apply_corrections(lines: DataFrame, effective_changes: DataFrame) -> DataFrame:
    """Apply ``effective_changes`` to raw ``lines``. Deleted lines are kept, with a ``reason``."""
    change_type = col("change_type")
    return (
        lines.join(effective_changes.select("row_id", change_type), "row_id", "left")
        .filter(~change_type.eqNullSafe(UPSERT))
        .unionByName(upserts(effective_changes).select(*lines.columns, change_type))
        .select(*lines.columns, when(change_type == DELETE, "deleted").alias("reason"))
    )


def build_ledger_entries(
    lines: DataFrame, menu: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich raw ``lines`` with a parsed timestamp, ``menu_price``, ``price`` and ``revenue``.

    ``price`` is the price at the time of sale. Undated lines fall back to the menu price, and
    items that are not on the menu have a null price.
    """
    conformed = conformed_lines(lines).withColumnRenamed("sale_month", "month_start")
    menu_prices = menu.select("item_id", col("item_price").alias("menu_price"))
    priced_lines = conformed.join(menu_prices, "item_id", "left")
    price_at_sale = coalesce(from_cents(col("logged_cents")), "menu_price")
    return (
        with_price_as_of(priced_lines, prices, "created_at")
        .withColumn("price", when(col("menu_price").isNotNull(), price_at_sale))
        .withColumn("revenue", (col("quantity") * col("price")).cast(MONEY))
        .drop("logged_cents")
    )


def stage_totals(
    raw_lines: DataFrame, duplicates: DataFrame, ledger: DataFrame, menu: DataFrame
) -> DataFrame:
    """Compute monthly lines, units, unpriced lines and revenue after each of the :data:`STAGES`.

    A line's values before redating and repricing can be derived from its ``ledger`` entry, so each
    input is aggregated once and only the aggregates are exploded into their stages.
    """
    month = col("month_start")
    menu_price = col("menu_price")

    def aggregate_for_stages(
        lines: DataFrame, keys: list[str], stages: dict[int, tuple]
    ) -> DataFrame:
        def build_stage_struct(
            number: int, stage_month: Column, price: Column
        ) -> Column:
            stage_number = lit(number).alias("stage_number")
            price = price.cast(MONEY).alias("price")
            return struct(stage_number, stage_month.alias("month_start"), price)

        stage_structs = array(
            *(build_stage_struct(number, *values) for number, values in stages.items())
        )
        totals = lines.groupBy("month_start", "menu_price", *keys).agg(
            count("*").alias("line_count"), F.sum("quantity").alias("units")
        )
        return totals.select(inline(stage_structs), "line_count", "units")

    def prepare_raw_lines(lines: DataFrame) -> DataFrame:
        typed = to_typed("order_lines", lines).join(menu, "item_id", "left")
        typed = typed.withColumnRenamed("item_price", "menu_price")
        return typed.withColumn("month_start", month_start(col("created_at")))

    before_redating = when(col("time_status") == "standard", month), menu_price
    price = col("price")
    ledger_stages = {
        2: before_redating,
        3: before_redating,
        4: (month, menu_price),
        5: (month, price),
    }
    partial_totals = [
        aggregate_for_stages(
            prepare_raw_lines(raw_lines), [], {1: (month, menu_price)}
        ),
        aggregate_for_stages(
            prepare_raw_lines(duplicates), [], {2: (month, menu_price)}
        ),
        aggregate_for_stages(ledger, ["time_status", "price"], ledger_stages),
    ]
    stage = element_at(lit(list(STAGES)), col("stage_number")).alias("stage")
    return (
        union_all(partial_totals)
        .groupBy("stage_number", stage, "month_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            sum_or_zero(when(price.isNull(), col("line_count"))).alias(
                "unpriced_lines"
            ),
            sum_or_zero(col("units") * col("price")).cast(MONEY).alias("revenue"),
        )
    )
