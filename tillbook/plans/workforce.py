"""Workforce reports and roster proposals over the tables in a data directory."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.workforce import (
    attribution,
    balancing,
    coverage,
    hours,
    pairing,
    staff_sales,
    staffing,
)
from tillbook.sources.tables import read_raw_table, read_tables


def weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rostered hours per employee and week."""
    tables = read_tables(spark, data_dir, "assignments", "shifts", "staff")
    return hours.weekly_hours(*tables)


def overtime_weeks(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """The weeks in which an employee worked more than 25 hours."""
    tables = read_tables(spark, data_dir, "assignments", "shifts", "staff")
    return hours.overtime_weeks(*tables, **options)


def hours_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees' working weeks, ranked by hours."""
    tables = read_tables(spark, data_dir, "assignments", "shifts", "staff")
    return hours.hours_rank(*tables)


def shifts_worked(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Year-to-date shift count per employee."""
    tables = read_tables(spark, data_dir, "rota")
    return hours.shifts_worked(*tables, **options)


def workload_rebalance(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Overworked and underworked employees, paired as candidates for shift reassignment."""
    tables = read_tables(spark, data_dir, "assignments", "shifts", "staff")
    return pairing.workload_rebalance(*tables, **options)


def weekly_payroll(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Actual working time, overtime and pay per employee and week."""
    tables = read_tables(spark, data_dir, "assignments", "shifts", "staff")
    return hours.weekly_payroll(*tables, **options)


def co_staffed_shifts(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Shift instances staffed by multiple employees, with their names."""
    tables = (
        read_raw_table(spark, data_dir, name)
        for name in ("assignments", "shifts", "staff")
    )
    return coverage.co_staffed_shifts(*tables, **options)


def understaffed_shifts(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Shift instances staffed by only one employee."""
    tables = (
        read_raw_table(spark, data_dir, name)
        for name in ("assignments", "shifts", "staff")
    )
    return coverage.understaffed_shifts(*tables, **options)


def unstaffed_shifts(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Scheduled shifts with no employees assigned."""
    tables = read_tables(spark, data_dir, "assignments", "shifts")
    return coverage.unstaffed_shifts(*tables, **options)


def double_booked_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees rostered on two overlapping shifts on the same date."""
    tables = read_tables(spark, data_dir, "assignments", "shifts")
    return coverage.double_booked_staff(*tables)


def short_rests(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Working days preceded by a rest period of less than eleven hours."""
    tables = read_tables(spark, data_dir, "assignments", "shifts")
    return coverage.short_rests(*tables, **options)


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly staffing levels compared with order volume."""
    tables = read_tables(spark, data_dir, "order_lines", "rota", "shifts")
    return coverage.hourly_staffing(*tables)


def shift_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift instances ranked by revenue, without double counting."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items", "rota", "shifts")
    return attribution.shift_revenue(*tables)


def top_shift_staff(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Employees who worked the shift instance with the highest revenue."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items", "rota", "shifts")
    return attribution.top_shift_staff(*tables, **options)


def staff_revenue_rank(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Employees ranked by the revenue generated during their shifts."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items", "rota", "shifts")
    return staff_sales.staff_revenue_rank(*tables, **options)


def uncovered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales that fall outside all rostered shifts."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items", "rota", "shifts")
    return attribution.uncovered_sales(*tables)


def balanced_roster(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Shift reassignments that reduce excess weekly hours without overloading other employees."""
    tables = read_tables(spark, data_dir, "assignments", "shifts", "staff")
    return balancing.rebalance_roster(*tables, **options)


def demand_based_roster(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """A roster for next week that matches expected demand and keeps hours balanced."""
    tables = read_tables(spark, data_dir, "order_lines", "rota", "shifts", "staff")
    return staffing.build_demand_based_roster(*tables, **options)
