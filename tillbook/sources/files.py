"""Lossless reads and writes of a single table in Parquet, ORC, JSON or CSV."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.filesystem import Folder

FORMATS = ("parquet", "orc", "json", "csv")

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
# Null is an empty field, while an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the number of rows a single task has to read.
_CSV_ROWS_PER_FILE = 2_000_000


def read_options(file_format: str) -> dict[str, str]:
    """Return reader options that fail fast on malformed records instead of producing nulls."""
    options = {"mode": "FAILFAST"}
    if file_format == "csv":
        # Spark reads empty strings as null unless nullValue is a sentinel absent from the data.
        options |= _CSV_DIALECT | {"nullValue": uuid4().hex}
        options |= {"multiLine": "true", "enforceSchema": "false"}
    return options


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory with an explicit schema."""
    return spark.read.load(path, file_format, schema, **read_options(file_format))


def repartition_for_write(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Rebalance so a small table or partition yields one file and a large one spans many tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def publish_table(
    df: DataFrame, folder: Folder, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` as the new table ``name`` in ``folder`` and read it back.

    The table is written to a staging path and renamed when complete, so an interrupted write never
    publishes a partial table. An existing table is never overwritten.
    """
    if folder.has(name):
        raise FileExistsError(f"{folder / name} already exists")
    staging_path = f"_drafts/{name}-{uuid4().hex}"
    writer = df.write.format(file_format)
    if file_format == "csv":
        writer = writer.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    if file_format == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(folder / staging_path)
    folder.move_into_place(staging_path, name)
    return read_files(df.sparkSession, folder / name, df.schema, file_format)
