"""Consistency checks for issues that violate no declared rule but still affect reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from tillbook.operators.common.frames import (
    count_rows_by_source,
    null_safe_join,
    union_all,
)
from tillbook.operators.common.sieve import sift
from tillbook.sources.scratch import materialize
from tillbook.sources.task_size import small_tasks

# (child table, foreign key column, parent table, referenced column)
FOREIGN_KEYS = (
    ("order_lines", "item_id", "menu_items", "item_id"),
    ("recipes", "recipe_id", "menu_items", "sku"),
    ("recipes", "ing_id", "ingredients", "ing_id"),
    ("inventory", "ing_id", "ingredients", "ing_id"),
    ("rota", "staff_id", "staff", "staff_id"),
    ("rota", "shift_id", "shifts", "shift_id"),
    ("assignments", "staff_id", "staff", "staff_id"),
    ("assignments", "shift_id", "shifts", "shift_id"),
)


def find_orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values with no parent row, including null, and the row count of each.

    Those rows are silently dropped from every report that joins on the key.
    """

    def find_orphans(
        table: str, column: str, parent_table: str, parent_column: str
    ) -> DataFrame:
        parent_keys = tables[parent_table].select(
            col(parent_column).alias("missing_value")
        )
        return (
            tables[table]
            .groupBy(col(column).alias("missing_value"))
            .agg(count("*").alias("row_count"))
            .join(parent_keys, "missing_value", "left_anti")
            .select(
                lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
            )
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def reconcile_rosters(rota: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the duties whose row counts differ between the two copies of the roster."""
    duty_keys = ["work_date", "shift_id", "staff_id"]
    rota_count = col("rota_rows")
    assignment_count = col("assignment_rows")
    status = (
        when(assignment_count == 0, "only_rota")
        .when(rota_count == 0, "only_assignments")
        .otherwise("count_differs")
    )
    return (
        count_rows_by_source(
            rota_rows=rota.select(duty_keys),
            assignment_rows=assignments.select(duty_keys),
        )
        .filter(rota_count != assignment_count)
        .withColumn("status", status)
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return order lines that duplicate an earlier line, ``kept_row_id``, ignoring ``row_id``.

    Expects raw lines, so that two unparseable timestamps match only if their text does. Lines
    without an order id are never treated as duplicates.

    Candidates are found by shuffling only row hashes, then compared in full. Both steps aggregate
    and join back to avoid skew: a window would send every copy of a line to a single task.
    """
    dedup_columns = [column for column in lines.columns if column != "row_id"]
    hashed = lines.filter(col("order_id").isNotNull()).withColumn(
        "digest", xxhash64(*dedup_columns)
    )
    duplicate_digests = (
        hashed.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    with small_tasks(lines.sparkSession):
        duplicate_digests = materialize(duplicate_digests, "digests")
    prefiltered, _ = sift(hashed, duplicate_digests, "digest")
    candidates = materialize(
        prefiltered.join(duplicate_digests, "digest", "left_semi"), "suspects"
    )
    originals = candidates.groupBy(dedup_columns).agg(
        F.min("row_id").alias("kept_row_id")
    )
    return (
        null_safe_join(candidates, originals, dedup_columns)
        .filter(col("row_id") != col("kept_row_id"))
        .select("row_id", "kept_row_id", "order_id", "item_id", "quantity")
    )
