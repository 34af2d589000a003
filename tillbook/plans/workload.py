"""The standard set of reports, produced and saved in one restartable run."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tillbook.defaults import AS_OF
from tillbook.functions.numeric import sum_or_zero
from tillbook.operators.baskets import combinations
from tillbook.operators.common.frames import count_rows_by_source, create_small_df
from tillbook.operators.common.lines import condensed
from tillbook.operators.customers import loyalty
from tillbook.operators.products import performance
from tillbook.operators.sales import categories, peaks, trends
from tillbook.operators.workforce import attribution, hours, staff_sales
from tillbook.plans import (
    baskets,
    customers,
    database,
    inventory,
    maintenance,
    products,
    sales,
    workforce,
)
from tillbook.plans.concurrency import run_together
from tillbook.plans.passes import CUSTOMER_WEEK, Pass, present_totals, restated_totals
from tillbook.sources.files import publish_table
from tillbook.sources.filesystem import Folder
from tillbook.sources.schema import DECLARED_TABLES
from tillbook.sources.scratch import materialize, release, scratch_path
from tillbook.sources.store import Store
from tillbook.sources.tables import read_tables, verify_schema
from tillbook.sources.views import as_view

Report = Callable[..., DataFrame]

_log = logging.getLogger(__name__)

# Reports are numbered from 1 in this order.
STANDARD_REPORTS = (
    workforce.weekly_hours,
    workforce.overtime_weeks,
    workforce.hours_rank,
    workforce.workload_rebalance,
    workforce.co_staffed_shifts,
    workforce.understaffed_shifts,
    sales.sales_by_hour,
    sales.monthly_kpis,
    sales.top_category,
    customers.frequent_customers,
    customers.lapsed_customers,
    sales.orders_by_daypart,
    products.top_items,
    products.slow_item_actions,
    products.marketing_tiers,
    inventory.low_stock,
    workforce.shifts_worked,
    baskets.basket_combinations,
    customers.loyal_customers,
    products.top_item_by_daypart,
    workforce.top_shift_staff,
    workforce.staff_revenue_rank,
)

# No correction of an order line can change these.
_REPORTS_WITHOUT_ORDER_LINES = (
    *STANDARD_REPORTS[:6],
    inventory.low_stock,
    workforce.shifts_worked,
)


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Save the 22 standard reports as Parquet under their names, and count each one's saved rows.

    A report gets its name only once it is complete, so a second run into the same ``target`` keeps
    the finished reports and produces the rest. The saved ``monthly_kpis`` is published as a view.
    An ``as_of`` of None means today.
    """
    run_together(
        spark, lambda name: verify_schema(spark, data_dir, name), DECLARED_TABLES
    )
    folder = Folder(spark, target or scratch_path(spark, "reports"))
    [saved] = _save_reports(
        spark, data_dir, as_of or date.today(), {folder: STANDARD_REPORTS}
    )
    as_view("monthly_kpis", saved[sales.monthly_kpis].orderBy("month"))
    return _build_summary(spark, lambda report: [saved[report].count()], "row_count")


def nightly_close(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Load the database, correct it, save the 22 reports, and tell how far each was restated.

    ``target`` gets the ``database``, its ``reports``, and those that read order lines once more as
    they were ``before`` the corrections. A changed row counts both as added and as removed. A
    second run into the same ``target`` keeps every finished step, so use a new one each night.
    The database's superseded folders are needed until the close has finished.
    """
    folder = Folder(spark, target or scratch_path(spark, "close"))
    as_of = as_of or date.today()
    folder.claim(data_dir=str(data_dir).rstrip("/"), as_of=as_of.isoformat())
    stored = folder / "database"
    if "order_lines" not in Store(spark, stored):
        verify_schema(spark, data_dir, "order_changes")
        database.load_database(spark, data_dir, stored)
    if "applied_changes" not in Store(spark, stored):
        maintenance.merge_order_changes(spark, data_dir, stored)
    affected = [
        report
        for report in STANDARD_REPORTS
        if report not in _REPORTS_WITHOUT_ORDER_LINES
    ]
    wanted = {
        Folder(spark, folder / "reports"): STANDARD_REPORTS,
        Folder(spark, folder / "before"): affected,
    }
    after, before = _save_reports(spark, stored, as_of, wanted, restated_totals)

    def restatement(report: Report) -> Sequence[int]:
        if report not in before:
            return after[report].count(), 0, 0
        gain = col("new") - col("old")
        figures = col("new"), greatest(gain, lit(0)), greatest(-gain, lit(0))
        compared = count_rows_by_source(new=after[report], old=before[report])
        return compared.agg(*map(sum_or_zero, figures)).first()

    return _build_summary(spark, restatement, "row_count", "rows_added", "rows_removed")


def _save_reports(
    spark: SparkSession,
    source: str,
    as_of: date,
    wanted: Mapping[Folder, Sequence[Report]],
    run_passes: Callable[..., list[list[DataFrame]]] = present_totals,
) -> list[dict[Report, DataFrame]]:
    """Produce the ``wanted`` reports that their folders lack, and return all of them as saved.

    For each pass, ``run_passes`` gives one table of totals per folder.
    """
    for folder in wanted:
        folder.claim(data_dir=str(source).rstrip("/"), as_of=as_of.isoformat())
    # The slowest reports stand near the end of the list, so that is where the work starts.
    jobs = [
        (folder, report) for folder in wanted for report in reversed(wanted[folder])
    ]
    pending = [
        (folder, report) for folder, report in jobs if not folder.has(report.__name__)
    ]
    shared = _plan_shared_scans(spark, source, as_of)
    passes = list(
        dict.fromkeys(shared[report][0] for _, report in pending if report in shared)
    )
    totals = [dict(zip(wanted, tables)) for tables in run_passes(spark, source, passes)]

    def compute(folder: Folder, report: Report) -> DataFrame:
        # Only a pass knows the lines in each folder's state, so every report on them needs one.
        if report in _REPORTS_WITHOUT_ORDER_LINES and report not in shared:
            return report(spark, source)
        total, operator, *arguments = shared[report]
        return operator(totals[passes.index(total)][folder], *arguments)

    def produce(job: tuple[Folder, Report]) -> DataFrame:
        folder, report = job
        name = report.__name__
        if job in pending:
            saved = publish_table(compute(folder, report), folder, name)
        else:
            saved = spark.read.parquet(folder / name)
        _log.info("%s %s", "saved" if job in pending else "kept", folder / name)
        return saved

    saved = dict(zip(jobs, run_together(spark, produce, jobs)))
    for tables in totals:
        release(*tables.values())
    return [
        {report: saved[folder, report] for report in wanted[folder]}
        for folder in wanted
    ]


def _plan_shared_scans(
    spark: SparkSession, source: str, as_of: date
) -> dict[Report, tuple]:
    """Per report that starts from a pass over a large table: that, an operator and arguments."""
    menu, rota, shifts, staff = read_tables(
        spark, source, "menu_items", "rota", "shifts", "staff"
    )
    by_item = Pass(condensed)
    by_month = Pass(partial(trends.month_totals, menu=menu))
    by_basket = Pass(partial(combinations.item_combinations, menu=menu))
    by_customer = Pass(loyalty.customer_totals, CUSTOMER_WEEK)
    by_busy_week = Pass(loyalty.busy_weeks, CUSTOMER_WEEK)
    footprints = partial(staff_sales.segment_footprints, menu=menu, shifts=shifts)
    by_segment = Pass(footprints, combine=staff_sales.combined_footprints)
    by_week = Pass(
        partial(hours.working_weeks, shifts=shifts, staff=staff), table="assignments"
    )
    return {
        sales.monthly_kpis: (by_month, trends.kpis_of_months),
        sales.sales_by_hour: (by_item, peaks.sales_by_hour, menu),
        sales.top_category: (by_item, categories.top_category, menu),
        sales.orders_by_daypart: (by_item, peaks.orders_by_daypart),
        products.top_items: (by_item, performance.top_items, menu),
        products.slow_item_actions: (by_item, performance.slow_item_actions, menu),
        products.marketing_tiers: (by_item, performance.marketing_tiers, menu),
        products.top_item_by_daypart: (by_item, performance.top_item_by_daypart, menu),
        baskets.basket_combinations: (by_basket, combinations.named_combinations, menu),
        customers.frequent_customers: (by_busy_week, loyalty.fewest_lines_first),
        customers.loyal_customers: (by_customer, loyalty.loyal_among),
        customers.lapsed_customers: (by_customer, loyalty.lapsed_customers, as_of),
        workforce.top_shift_staff: (
            by_segment,
            attribution.staff_of_best_shifts,
            rota,
            shifts,
        ),
        workforce.staff_revenue_rank: (
            by_segment,
            staff_sales.rank_staff,
            rota,
            shifts,
        ),
        workforce.weekly_hours: (by_week, hours.weeks_in_order),
        workforce.overtime_weeks: (by_week, hours.weeks_above),
        workforce.hours_rank: (by_week, hours.weeks_ranked),
    }


def _build_summary(
    spark: SparkSession, figures: Callable[[Report], Sequence[int]], *names: str
) -> DataFrame:
    """One row per standard report, with its ``figures`` under the given ``names``."""
    results = zip(STANDARD_REPORTS, run_together(spark, figures, STANDARD_REPORTS))
    rows = [
        (number, report.__name__, *own)
        for number, (report, own) in enumerate(results, 1)
    ]
    columns = "".join(f", {name} long" for name in names)
    return create_small_df(
        spark, rows, f"report_number int, report_name string{columns}"
    )
