"""Jobs that load raw CSV records into the declared tables.

Accepted rows and rejected records are committed together, and both retain their ``record_id``.
Later runs against the same target are therefore incremental and process only new records. A target
populated by another job is rejected before anything is written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillbook.functions.parsing import parse_timestamp
from tillbook.operators.common.frames import union_all
from tillbook.operators.ingest.records import (
    ALL_TABLES,
    find_duplicate_keys,
    validate_records,
    to_table_rows,
)
from tillbook.plans.concurrency import run_together
from tillbook.sources.schema import ORDER_LINES, Table
from tillbook.sources.scratch import materialize, scratch_path
from tillbook.sources.store import LayoutMismatch, Store
from tillbook.sources.tables import read_table


def import_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all nine tables from the import records and return rejected records with a reason."""
    store = Store(spark, target or scratch_path(spark, "import"))
    _import_records(store, read_table(spark, data_dir, "import_records"), ALL_TABLES)
    return store.read("quarantine")


def import_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load only the order lines, parsing timestamps, and return them with their ``record_id``."""

    def parse_created_at(lines: DataFrame) -> DataFrame:
        return lines.withColumn("created_at", parse_timestamp(col("created_at")))

    store = Store(spark, target or scratch_path(spark, "import"))
    records = read_table(spark, data_dir, "import_records")
    order_line_records = records.filter(col("target_table") == ORDER_LINES.name)
    _import_records(store, order_line_records, [ORDER_LINES], parse_created_at)
    return store.read(ORDER_LINES.name)


def _import_records(
    store: Store,
    records: DataFrame,
    tables: Sequence[Table],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append unprocessed records to ``tables`` or ``quarantine``, then commit."""
    table_names = [table.name for table in tables]
    has_existing_tables = any(name in store for name in ("quarantine", *table_names))
    if has_existing_tables and store.marks.get("imported") != table_names:
        raise LayoutMismatch("the target holds tables that this import did not write")
    new_records = records.distinct()
    existing_keys = None
    if "quarantine" in store:
        accepted = union_all(_read_stored_keys(store, table) for table in tables)
        processed_ids = accepted.select("record_id").union(
            store.read("quarantine").select("record_id")
        )
        new_records = new_records.join(processed_ids, "record_id", "left_anti")
        existing_keys = accepted.drop("record_id")

    # Partition by destination so that each table's job reads only its own records.
    destination = when(col("reason").isNull(), col("target_table")).otherwise(
        "quarantine"
    )
    validated = validate_records(new_records, tables).withColumn(
        "destination", destination
    )
    validated = materialize(validated, "records", partition_by="destination")
    is_invalid = col("destination") == "quarantine"
    rejected = validated.filter(is_invalid).union(
        find_duplicate_keys(validated.filter(~is_invalid), existing_keys)
    )
    quarantined = store.append(
        "quarantine", rejected.select(*records.columns, "reason")
    )
    duplicates = quarantined.filter(col("reason") == "duplicate_key")

    def load_table(table: Table) -> None:
        valid_records = validated.filter(col("destination") == table.name)
        table_duplicates = duplicates.filter(col("target_table") == table.name)
        table_df = to_table_rows(
            valid_records.join(table_duplicates, "record_id", "left_anti"), table
        )
        store.append(table.name, transform(table_df))

    run_together(store.spark, load_table, tables)
    store.commit(imported=table_names)


def _read_stored_keys(store: Store, table: Table) -> DataFrame:
    key = col(table.key.name).cast("string").alias("key")
    return store.read(table.name).select(
        lit(table.name).alias("target_table"), key, "record_id"
    )
