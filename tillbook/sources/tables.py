"""Read input tables from a folder using their declared schemas.

Each table is a file or subfolder named ``<table>.parquet``, ``.orc``, ``.json`` or ``.csv``. The
folder may also be a store written by ``load_database`` or ``import_tables``. Tables in a loaded
database are already typed, so reports skip string parsing. Its order lines also retain the
``sale_month`` partition column, which enables partition pruning for reports filtered by date.
"""

import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.types import StructField, StructType

from tillbook.sources.conversion import to_raw, to_typed
from tillbook.sources.files import FORMATS, read_files, read_options
from tillbook.sources.filesystem import Folder
from tillbook.sources.schema import TABLES
from tillbook.sources.store import Store

# A sentinel SQL literal for each type, chosen to be unlikely in real data.
_PLACEHOLDERS = {
    "string": "'\U0010ffff'",
    "integer": "-2147483647",
    "long": "-9223372036854775807",
    "decimal": "-999.99",
    "date": "DATE'9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9999-12-30 00:00:00'",
}


class SchemaMismatch(ValueError):
    """A declared column is missing from a table's files or has the wrong type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a full table with typed columns; see :mod:`tillbook.sources.conversion`."""
    return to_typed(name, _read_source_table(spark, folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several typed tables, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a full table in its raw form, leaving date and time strings unparsed."""
    return to_raw(name, _read_source_table(spark, folder, name).drop("sale_month"))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a typed table as a file stream that includes existing and newly arriving files."""
    file_format = _detect_format(spark, folder, name)
    if file_format is None:
        raise FileNotFoundError(f"{folder} holds no files for table {name}")
    reader = spark.readStream.options(**read_options(file_format))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores new files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A file stream accepts a single file only through a glob; the braces also match a folder.
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder))
    pattern = f"{escaped_folder}/{{{name}.{file_format}}}"
    return to_typed(name, reader.load(pattern, file_format, TABLES[name].schema))


def verify_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every file in the table has all declared columns.

    Spark silently reads a missing Parquet or ORC column, or a missing JSON key, as null. A wrong
    CSV header, or a type mismatch in any file but the first, fails at read time instead.
    """
    file_format = _detect_format(spark, folder, name)
    path = f"{folder}/{name}.{file_format}"
    if file_format in ("parquet", "orc"):
        _verify_first_file(spark, path, file_format, name)
    if file_format in ("parquet", "orc", "json"):
        _verify_no_missing_columns(spark, path, file_format, name)


def _verify_first_file(
    spark: SparkSession, path: str, file_format: str, name: str
) -> None:
    try:
        actual_types = dict(spark.read.load(path, file_format).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            # The table's folder has no files yet.
            return
        raise
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.type.simpleString()}"
        for field in TABLES[name].fields
        if actual_types.get(field.name) != field.type.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"table {name}: {'; '.join(mismatches)}")


def _verify_no_missing_columns(
    spark: SparkSession, path: str, file_format: str, name: str
) -> None:
    """Detect missing columns by reading with a sentinel value as each column's default.

    Column statistics let Spark skip data without sentinels, so for a valid Parquet or ORC file it
    reads little more than the footer.
    """
    schema = TABLES[name].schema
    defaults = {
        field.name: _PLACEHOLDERS[field.dataType.typeName()] for field in schema
    }
    predicates = {
        column: col(column) == expr(value) for column, value in defaults.items()
    }

    def count_sentinels(read_schema: StructType) -> Counter:
        df = read_files(spark, path, read_schema, file_format).filter(
            reduce(or_, predicates.values())
        )
        return Counter(
            dict(zip(predicates, df.agg(*map(count_if, predicates.values())).first()))
        )

    def with_default(field: StructField) -> StructField:
        value = f"CAST({defaults[field.name]} AS {field.dataType.simpleString()})"
        return StructField(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": value}
        )

    sentinel_counts = count_sentinels(StructType(list(map(with_default, schema))))
    # Subtract real data values that happen to equal a sentinel.
    if sentinel_counts.total() and (
        missing := sentinel_counts - count_sentinels(schema)
    ):
        mismatches = (
            f"{column} is missing in {count} rows" for column, count in missing.items()
        )
        raise SchemaMismatch(f"table {name}: {'; '.join(mismatches)}")


def _detect_format(spark: SparkSession, folder: str, name: str) -> str | None:
    source_dir = Folder(spark, folder)
    return next(
        (suffix for suffix in FORMATS if source_dir.has(f"{name}.{suffix}")), None
    )


def _read_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    file_format = _detect_format(spark, folder, name)
    if file_format is None:
        # A stored table has its declared columns first, followed by metadata columns.
        df = Store(spark, folder).read(name)
        metadata_cols = df.columns[len(TABLES[name].fields) :]
        keep_prefixes = ("delivered_", "sale_month")
        return df.drop(
            *(
                column
                for column in metadata_cols
                if not column.startswith(keep_prefixes)
            )
        )
    return read_files(
        spark, f"{folder}/{name}.{file_format}", TABLES[name].schema, file_format
    )
