"""Streaming overtime and low-stock alerts, which late data can update or retract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    dayofweek,
    min_by,
    when,
)

from tillbook.defaults import LOW_STOCK_PACKS, WEEKLY_HOURS
from tillbook.functions.temporal import month_start, sunday_of
from tillbook.operators.common.lines import daily_units, filter_on_menu
from tillbook.operators.inventory.stock import amounts_used, packs_in_stock
from tillbook.operators.workforce.duties import with_listed_length
from tillbook.sources.merging import upsert
from tillbook.sources.scratch import staged
from tillbook.sources.store import Store
from tillbook.streaming.job import StreamJob
from tillbook.streaming.sales import upsert_daily_units


def overtime_alerts(
    assignments: DataFrame,
    shifts: DataFrame,
    staff: DataFrame,
    max_hours: int = WEEKLY_HOURS,
) -> StreamJob:
    """Build a streaming job that flags weeks in which an employee is scheduled over ``max_hours``.

    ``crossed_on`` is the first date on which the week's cumulative hours exceed the limit. The state
    holds seven running totals per employee and week. Overnight shifts have negative hours and can
    retract an alert. Only weeks over the limit are joined to ``staff``, so an employee's
    assignments can be partially aggregated across partitions.
    """
    cumulative_hours = (
        F.sum(when(dayofweek("work_date") <= day, col("hours"))) for day in range(1, 8)
    )
    weekly_hours = (
        with_listed_length(assignments.filter(col("work_date").isNotNull()), shifts)
        .groupBy("staff_id", sunday_of(col("work_date")).alias("week_start"))
        .agg(array(*cumulative_hours).alias("through"))
    )
    over_limit_dates = (
        when(col("through")[day] > max_hours, date_add("week_start", day))
        for day in range(7)
    )
    totals = weekly_hours.select(
        "staff_id",
        "week_start",
        coalesce(*over_limit_dates).alias("crossed_on"),
        col("through")[6].alias("total_worked_hours"),
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        with staged(store.spark, batch_df) as updates:
            updates = updates.withColumn("month", month_start(col("week_start")))
            overtime_weeks = updates.filter(col("total_worked_hours") > max_hours)
            alerts = overtime_weeks.join(staff, "staff_id", "left_semi")
            upsert(
                store,
                "alerts",
                alerts,
                ["staff_id", "week_start"],
                "month",
                replacing=updates,
            )

    return StreamJob(
        totals, process_batch, "alerts", tuple(totals.columns), {"max_hours": max_hours}
    )


def low_stock_alerts(
    lines: DataFrame,
    menu: DataFrame,
    recipes: DataFrame,
    ingredients: DataFrame,
    inventory: DataFrame,
    below: int = LOW_STOCK_PACKS,
) -> StreamJob:
    """Build a streaming job that finds the first date each ingredient falls under ``below`` packs.

    ``inventory`` is the opening stock, and no restocking is assumed. Alerts are recomputed from
    stored daily item totals, whose size is bounded by the number of dates and menu items.
    """
    pack_weight = col("ing_weight").cast("long")
    opening_stock = (
        ingredients.filter(pack_weight > 0)
        .join(packs_in_stock(inventory), "ing_id")
        .withColumn("opening_amount", col("packs_in_stock") * pack_weight)
    )
    cumulative_usage = F.sum("amount_used").over(
        Window.partitionBy("ing_id").orderBy("sale_date")
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        with staged(store.spark, batch_df) as updates:
            upsert_daily_units(store, updates)
        alerts = (
            amounts_used(store.read("daily_units"), menu, recipes, "sale_date")
            .join(opening_stock, "ing_id")
            .withColumn("amount_left", col("opening_amount") - cumulative_usage)
            .filter(col("amount_left") < pack_weight * below)
            .groupBy("ing_id", "opening_amount")
            .agg(
                F.min("sale_date").alias("low_on"),
                min_by("amount_left", "sale_date").alias("amount_left"),
            )
        )
        store.replace("alerts", alerts)

    columns = ("ing_id", "opening_amount", "low_on", "amount_left")
    return StreamJob(
        daily_units(filter_on_menu(lines, menu)),
        process_batch,
        "alerts",
        columns,
        {"below": below},
    )
