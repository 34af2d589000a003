"""Jobs that publish results for downstream consumers."""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.defaults import AS_OF
from tillbook.functions.numeric import MONEY
from tillbook.operators.common.frames import create_small_df, union_all
from tillbook.operators.common.sieve import sift
from tillbook.operators.customers import lists
from tillbook.operators.ingest.changes import judge_changes, latest_changes
from tillbook.operators.quality.consistency import find_duplicate_lines
from tillbook.operators.sales import ledger
from tillbook.plans import database as loading
from tillbook.sources.lasting_names import (
    create_database,
    create_management_views,
    quote_identifier,
    register_table,
)
from tillbook.sources.schema import DECLARED_TABLES
from tillbook.sources.scratch import scratch_path, staged
from tillbook.sources.store import LayoutMismatch, Store
from tillbook.sources.tables import read_raw_table, read_table, read_tables

_REVENUE_COLUMN_BY_VIEW = {
    "monthly_kpis": "revenue_per_month",
    "category_revenue": "revenue",
    "customer_segments": "spend",
}


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str = "tillbook",
) -> DataFrame:
    """Load the nine tables and publish them with three management views in a catalog ``database``.

    Any session sharing the catalog can then query them with SQL. Returns the row count of each
    object and the revenue of each view, as read from a separate session. Republishing replaces
    the objects. Other changes to ``target`` are not visible until then.
    """
    target = target or scratch_path(spark, "published")
    loading.load_database(spark, data_dir, target)
    store = Store(spark, target)
    create_database(spark, database, f"{target}/_catalog")
    for name, table in DECLARED_TABLES.items():
        register_table(
            store, database, name, store.read(name).columns[: len(table.columns)]
        )
    create_management_views(spark, database)

    def summarize_object(session: SparkSession, name: str) -> DataFrame:
        revenue = (
            F.sum(_REVENUE_COLUMN_BY_VIEW[name])
            if name in _REVENUE_COLUMN_BY_VIEW
            else lit(None)
        )
        return session.table(f"{quote_identifier(database)}.{name}").select(
            lit(name).alias("object_name"),
            lit("view" if name in _REVENUE_COLUMN_BY_VIEW else "table").alias("kind"),
            count("*").alias("row_count"),
            revenue.cast(MONEY).alias("revenue"),
        )

    reader_session = spark.newSession()
    summary = union_all(
        summarize_object(reader_session, name)
        for name in (*DECLARED_TABLES, *_REVENUE_COLUMN_BY_VIEW)
    )
    return create_small_df(spark, summary.collect(), summary.schema.toDDL())


def customer_lists(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ignore_case_and_accents: bool = True,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Write the frequent, loyal and lapsed customer lists, overwriting any existing ones."""
    store = Store(spark, target or scratch_path(spark, "customer-lists"))
    lines = read_table(spark, data_dir, "order_lines")
    lists_df = lists.customer_lists(lines, ignore_case_and_accents, as_of)
    stored = store.replace("customer_lists", lists_df, partition_by="list_name")
    store.commit()
    return stored


def sales_ledger(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write cleaned order lines to a ledger and return monthly totals for each cleaning stage.

    The raw (``delivered``) lines are ``corrected`` from the change feed and ``deduplicated``. They
    are then ``redated`` if their timestamp is in day-first format, and ``repriced`` using the
    point-in-time price. Three tables in ``target`` are overwritten in a single commit: ``ledger``,
    ``set_aside`` (excluded lines) and ``quarantine`` (rejected changes). The last two include a
    reason.

    Only candidates for correction or deduplication are shuffled and staged. All other lines pass
    directly from the input to the ledger.
    """
    store = Store(spark, target or scratch_path(spark, "ledger"))
    if "quarantine" in store and "ledger" not in store:
        raise LayoutMismatch("the target holds the quarantine of another job")
    raw_lines = read_raw_table(spark, data_dir, "order_lines")
    changes = read_table(spark, data_dir, "order_changes")
    menu, prices = read_tables(spark, data_dir, "menu_items", "menu_prices")
    validated_changes = judge_changes(changes)
    is_valid = col("reason").isNull()
    store.replace("quarantine", validated_changes.filter(~is_valid).distinct())
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(spark, df))

        effective_changes = stage(latest_changes(validated_changes.filter(is_valid)))
        change_candidates, unchanged = sift(raw_lines, effective_changes, "row_id")
        corrected = stage(
            ledger.apply_corrections(change_candidates, effective_changes)
        )
        active_lines = unchanged.unionByName(corrected.filter(is_valid).drop("reason"))

        duplicate_ids = stage(find_duplicate_lines(active_lines).select("row_id"))
        duplicate_candidates, non_duplicates = sift(
            active_lines, duplicate_ids, "row_id"
        )
        duplicate_candidates = stage(duplicate_candidates)
        duplicates = duplicate_candidates.join(duplicate_ids, "row_id").withColumn(
            "reason", lit("repeated")
        )
        excluded = store.replace(
            "set_aside", corrected.filter(~is_valid).union(duplicates)
        )

        deduplicated = non_duplicates.unionByName(
            duplicate_candidates.join(duplicate_ids, "row_id", "left_anti")
        )
        entries = ledger.build_ledger_entries(deduplicated, menu, prices)
        entries = store.replace("ledger", entries, partition_by="month_start")
    store.commit()
    return ledger.stage_totals(
        raw_lines, excluded.filter("reason = 'repeated'"), entries, menu
    )
