"""Schemas and column constraints for the input tables.

Nine *declared tables* make up the business database. Three additional *feeds* deliver raw records,
corrections and price changes. The types match the raw source files;
:mod:`tillbook.sources.conversion` parses date and time strings into typed values.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition and its validation constraints."""

    name: str
    type: DataType = StringType()
    required: bool = False
    minimum: int | None = None
    max_length: int | None = None
    is_time_of_day: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


ORDER_LINES = Table(
    "order_lines",
    (
        Field("row_id", LongType()),
        Field("order_id"),
        Field("created_at"),
        Field("item_id", max_length=10),
        Field("quantity", IntegerType(), required=True, minimum=1),
        Field("cust_name", max_length=50),
        Field("in_or_out"),
    ),
)

MENU_ITEMS = Table(
    "menu_items",
    (
        Field("item_id", max_length=10),
        Field("sku", required=True, max_length=20),
        Field("item_name", required=True, max_length=50),
        Field("item_cat", required=True, max_length=30),
        Field("item_size", required=True, max_length=10),
        Field("item_price", DecimalType(5, 2), required=True, minimum=0),
    ),
)

RECIPES = Table(
    "recipes",
    (
        Field("row_id", LongType()),
        Field("recipe_id", required=True, max_length=20),
        Field("ing_id", required=True, max_length=20),
        Field("quantity", IntegerType(), required=True, minimum=1),
    ),
)

INGREDIENTS = Table(
    "ingredients",
    (
        Field("ing_id", max_length=10),
        Field("ing_name", required=True, max_length=100),
        Field("ing_weight", IntegerType(), required=True),
        Field("ing_meas", max_length=16),
        Field("ing_price", DecimalType(10, 2)),
    ),
)

INVENTORY = Table(
    "inventory",
    (
        Field("inv_id", max_length=10),
        Field("ing_id", required=True, max_length=10),
        Field("quantity", IntegerType(), required=True, minimum=0),
    ),
)

STAFF = Table(
    "staff",
    (
        Field("staff_id", max_length=10),
        Field("first_name", max_length=50),
        Field("last_name", max_length=50),
        Field("job_position", max_length=50),
        Field("sal_per_hour", DecimalType(10, 2)),
    ),
)

SHIFTS = Table(
    "shifts",
    (
        Field("shift_id", max_length=10),
        Field("day_of_week", max_length=10),
        Field("start_time", is_time_of_day=True),
        Field("end_time", is_time_of_day=True),
    ),
)

ROTA = Table(
    "rota",
    (
        Field("row_id", LongType()),
        Field("rota_id", max_length=10),
        Field("work_date", DateType()),
        Field("shift_id", max_length=10),
        Field("staff_id", max_length=10),
    ),
)

ASSIGNMENTS = Table(
    "assignments",
    (
        Field("row_id", LongType()),
        Field("rota_id", max_length=10),
        Field("work_date", max_length=10),
        Field("shift_id", max_length=10),
        Field("staff_id", max_length=10),
    ),
)

IMPORT_RECORDS = Table(
    "import_records",
    (
        Field("record_id", LongType()),
        Field("target_table"),
        Field("file_name"),
        Field("csv_text"),
    ),
)

ORDER_CHANGES = Table(
    "order_changes",
    (
        Field("change_id", LongType()),
        Field("changed_at", TimestampNTZType()),
        Field("change_type"),
        *(Field(field.name, field.type) for field in ORDER_LINES.fields),
    ),
)

MENU_PRICES = Table(
    "menu_prices",
    (
        Field("price_id", LongType()),
        Field("item_id"),
        Field("effective_at", TimestampNTZType()),
        Field("item_price", DecimalType(5, 2)),
    ),
)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


DECLARED_TABLES = _index_by_name(
    ORDER_LINES,
    MENU_ITEMS,
    RECIPES,
    INGREDIENTS,
    INVENTORY,
    STAFF,
    SHIFTS,
    ROTA,
    ASSIGNMENTS,
)
FEEDS = _index_by_name(IMPORT_RECORDS, ORDER_CHANGES, MENU_PRICES)
TABLES = DECLARED_TABLES | FEEDS
