"""Test raw record ingestion. All malformed records are synthetic test data."""

from datetime import datetime

from tests.datasets import with_row_ids
from tests.support import rows, write_tables
from tillbook.plans.imports import import_order_lines, import_tables
from tillbook.sources.store import Store


def test_records_get_first_matching_rejection_reason(spark, tmp_path):
    cases = [
        ("gift_cards", "1,2", "unknown_table"),
        ("recipes", "1,K1,G1", "malformed"),
        ("recipes", '1,K1,G1,"2', "malformed"),
        ("recipes", "1,,G1,two", "bad_type"),
        ("recipes", '1,"",G1,0', "missing_value"),
        ("recipes", f"1,{'K' * 21},G1,0", "out_of_bounds"),
        ("recipes", f"1,{'K' * 21},G1,2", "too_long"),
        ("recipes", "1,K1,G1,2", None),
        ("recipes", "001,K2,G1,2", "duplicate_key"),
        ("inventory", "1,G1,0", None),
        ("inventory", "001,G1,0", None),
        ("shifts", "H1,Monday,7:00:00,", "bad_type"),
    ]
    records = with_row_ids([(table, "export.csv", text) for table, text, _ in cases])
    rejected_df = import_tables(spark, write_tables(tmp_path, import_records=records))
    reasons = dict(rows(rejected_df, "record_id", "reason"))
    assert [reasons.get(record[0]) for record in records] == [case[2] for case in cases]


def test_import_preserves_fields_and_deduplicates_records(spark, tmp_path):
    text = '7, N1 ,2024-02-12 09:00:00,,2,"Al ""Bo"", Jr","OUT\n\\"'
    records = [(1, "order_lines", "a.csv", text)] * 2 + [
        (2, "order_lines", "a.csv", text)
    ]
    data_dir = write_tables(tmp_path / "data", import_records=records)
    for _ in range(2):
        assert rows(import_order_lines(spark, data_dir, tmp_path / "store")) == [
            (7, " N1 ", datetime(2024, 2, 12, 9), None, 2, 'Al "Bo", Jr', "OUT\n\\", 1)
        ]
    quarantine_df = Store(spark, tmp_path / "store").read("quarantine")
    assert rows(quarantine_df, "record_id", "csv_text", "reason") == [
        (2, text, "duplicate_key")
    ]
