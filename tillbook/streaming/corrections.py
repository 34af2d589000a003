"""Incrementally update sales totals from a stream of order line corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.numeric import from_cents
from tillbook.functions.temporal import month_start
from tillbook.operators.common.frames import union_all
from tillbook.operators.common.lines import filter_dated_lines, with_prices
from tillbook.operators.ingest.change_log import (
    ROWS_PER_BLOCK,
    choose_blocks,
    logged_changes,
    near_changes,
    upserts,
)
from tillbook.sources.conversion import to_typed
from tillbook.sources.merging import add_to_totals
from tillbook.sources.schema import ORDER_LINES
from tillbook.sources.store import Store
from tillbook.streaming.job import StreamJob

_GROUP_KEYS = ("sale_date", "item_cat")


def corrected_sales(
    changes: DataFrame,
    lines: DataFrame,
    menu: DataFrame,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> StreamJob:
    """Build a streaming job that applies ``changes`` to daily category totals of static ``lines``.

    The lines are aggregated once, in the first batch. After that, each change retracts its line's
    previous contribution and adds the new version, if any. Only files near the changed row IDs are
    scanned. Retractions are priced from ``menu``, so changing the menu requires a new target.
    """

    def compute_deltas(*signed_inputs: tuple[DataFrame, int]) -> DataFrame:
        signed_lines = union_all(
            to_typed(
                ORDER_LINES.name,
                df.select(*ORDER_LINES.columns, lit(sign).alias("sign")),
            )
            for df, sign in signed_inputs
        )
        sign = col("sign")
        return (
            with_prices(filter_dated_lines(signed_lines), menu)
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.sum(sign).alias("line_count"),
                F.sum(sign * col("quantity")).alias("units"),
                from_cents(F.sum(sign * col("cents"))).alias("revenue"),
            )
            .withColumn("sale_month", month_start(col("sale_date")))
        )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        is_first_batch = "daily_sales" not in store
        if is_first_batch:
            choose_blocks(store, lines, rows_per_block)
        with logged_changes(store, batch_df) as latest_changes:
            if is_first_batch:
                signed_inputs = [(lines.join(latest_changes, "row_id", "left_anti"), 1)]
            else:
                signed_inputs = [
                    (df, -1) for df in _get_superseded_lines(latest_changes, lines)
                ]
            deltas = compute_deltas(*signed_inputs, (upserts(latest_changes), 1))
            has_lines = col("line_count") > 0
            add_to_totals(
                store, "daily_sales", deltas, _GROUP_KEYS, "sale_month", keep=has_lines
            )

    return StreamJob(
        changes,
        process_batch,
        "daily_sales",
        (*_GROUP_KEYS, "line_count", "units", "revenue"),
    )


def _get_superseded_lines(
    latest_changes: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the original ``lines`` and the earlier upserts that ``latest_changes`` supersede."""
    first_changes = latest_changes.filter(col("previous").isNull())
    originals = lines.filter(near_changes(first_changes)).join(
        first_changes, "row_id", "left_semi"
    )
    return originals, upserts(latest_changes.select("previous.*"))
