"""Test loading, exporting and cleaning full tables."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.support import assert_same_rows, rows, write_tables
from tillbook.plans import workforce
from tillbook.plans.catalog import PLANS
from tillbook.sources.files import publish_table
from tillbook.sources.filesystem import Folder
from tillbook.sources.tables import (
    SchemaMismatch,
)


@pytest.mark.parametrize("name", ["run_all_reports"])
def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"inv_id": ["V1"], "quantity": [1.5]}), tmp_path / "inventory.parquet"
    )
    with pytest.raises(SchemaMismatch, match="ing_id is missing.*quantity is double"):
        PLANS[name](spark, data_dir)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table rota"):
        workforce.shifts_worked(spark, tmp_path)


_TRICKY_TEXT = st.none() | st.text('a,"\n\r\\ \t#\0﻿ 🌱N', max_size=4)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(_TRICKY_TEXT, _TRICKY_TEXT), min_size=150))
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, records):
    df = spark.createDataFrame(records, "first string, last string")
    published_df = publish_table(
        df, Folder(spark, tmp_path_factory.mktemp("csv")), "texts", "csv"
    )
    assert_same_rows(rows(published_df), records)
