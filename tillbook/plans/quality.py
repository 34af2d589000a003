"""Data quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.quality import consistency, constraints
from tillbook.sources.schema import DECLARED_TABLES
from tillbook.sources.tables import read_raw_table, read_tables


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts in the incoming records for each declared constraint."""
    tables = read_tables(spark, data_dir, "import_records")
    return constraints.constraint_violations(*tables)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys with no matching parent row, which cause rows to be dropped from reports."""
    tables = {name: read_raw_table(spark, data_dir, name) for name in DECLARED_TABLES}
    return consistency.find_orphan_references(tables)


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches between the two roster tables, ``rota`` and ``assignments``."""
    tables = read_tables(spark, data_dir, "rota", "assignments")
    return consistency.reconcile_rosters(*tables)
