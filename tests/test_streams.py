"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from datetime import date, datetime
from random import Random

import pytest

from tests.datasets import EDGE_CASE_TABLES, SMALL_SHOP, make_order_line, with_row_ids
from tests.support import assert_matches_sql, append_to_tables, rows, stopped_at_commit
from tillbook.plans import streams
from tillbook.plans.catalog import PLANS
from tillbook.sources.store import Store
from tillbook.sources.tables import read_table, stream_table
from tillbook.streaming.alerts import overtime_alerts
from tillbook.streaming.sales import hourly_sales

SOURCES = {name: "order_lines" for name in PLANS if name.startswith("stream_")}
SOURCES |= {
    "stream_corrected_sales": "order_changes",
    "stream_overtime_alerts": "assignments",
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends input files, runs a stream on them and returns its sorted rows."""

    def append_and_run(plan, **tables):
        return sorted(
            rows(
                plan(
                    spark,
                    append_to_tables(tmp_path / "data", **tables),
                    tmp_path / "store",
                )
            )
        )

    return append_and_run


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward, tmp_path, name
):
    source = SOURCES[name]
    plan = PLANS[name]
    target = tmp_path / "store"
    shuffled_rows = Random(1).sample(
        EDGE_CASE_TABLES[source], len(EDGE_CASE_TABLES[source])
    )
    data_dir = append_to_tables(
        tmp_path / "data", **EDGE_CASE_TABLES | {source: shuffled_rows[::3]}
    )
    for offset in (1, 2):
        append_to_tables(tmp_path / "data", **{source: shuffled_rows[offset::3]})

    with stopped_at_commit(2):
        plan(spark, data_dir, target, files_per_batch=1)
    with stopped_at_commit(1, after=True):
        plan(spark, data_dir, target, files_per_batch=1)
    assert_matches_sql(plan(spark, data_dir, target, files_per_batch=1), name, awkward)
    assert Store(spark, target).marks["batch_id"] == 2


def test_late_line_merges_visits_across_month_boundary(arrive):
    def make_lines(*timestamps):
        return with_row_ids([make_order_line(at=timestamp) for timestamp in timestamps])

    initial_lines = make_lines(
        "2024-01-31 23:40:00", "2024-02-01 00:40:00", "2024-02-01 01:10:01"
    )
    assert len(arrive(streams.stream_customer_visits, order_lines=initial_lines)) == 3
    assert arrive(
        streams.stream_customer_visits, order_lines=make_lines("2024-02-01 00:10:00")
    ) == [
        ("Kim", datetime(2024, 1, 31, 23, 40), datetime(2024, 2, 1, 0, 40), 3, 3),
        ("Kim", datetime(2024, 2, 1, 1, 10, 1), datetime(2024, 2, 1, 1, 10, 1), 1, 1),
    ]


def test_late_lines_backdate_award_and_only_awards_table_is_stored(
    spark, tmp_path, arrive
):
    def make_lines(month, days):
        return with_row_ids(
            [make_order_line(at=f"2024-{month:02}-{day:02} 09:00:00") for day in days]
            * 2
        )

    plan = streams.stream_loyalty_awards
    assert arrive(plan, order_lines=make_lines(3, range(1, 30))) == [
        ("Kim", date(2024, 3, 5), 10, 5)
    ]
    assert arrive(plan, order_lines=make_lines(1, range(1, 9))) == [
        ("Kim", date(2024, 1, 5), 10, 5)
    ]
    assert [path.name for path in (tmp_path / "store").glob("[a-z]*")] == ["awards"]


@pytest.mark.parametrize(
    "plan", [streams.stream_customer_visits, streams.stream_loyalty_awards]
)
def test_single_day_batch_does_not_rewrite_other_partitions(spark, tmp_path, plan):
    def run_and_list_files(days, names):
        lines = [
            make_order_line(at=f"2024-03-{day:02} 09:00:00", name=name)
            for day in days
            for name in names
        ]
        data_dir = append_to_tables(
            tmp_path / "data", order_lines=with_row_ids(lines * 2)
        )
        return set(plan(spark, data_dir, tmp_path / "store").inputFiles())

    run_and_list_files(range(1, 5), ["Kim", "Lou"])
    before = run_and_list_files([5], ["Kim"])
    after = run_and_list_files([6], ["Kim", "Lou"])
    assert (
        before
        and before < after
        and all("=2024-03-06/" in path for path in after - before)
    )


def test_late_line_merges_into_multi_day_visit(spark, tmp_path):
    half_hour_times = [
        f"{hour:02}:{minute}:00" for hour in range(24) for minute in ("00", "30")
    ]
    multi_day_lines = [
        make_order_line(at=f"2024-03-0{day} {time}")
        for day in range(1, 5)
        for time in half_hour_times
    ]
    for lines in (multi_day_lines, [make_order_line(at="2024-03-01 12:10:00")]):
        data_dir = append_to_tables(tmp_path / "data", order_lines=with_row_ids(lines))
        visits_df = streams.stream_customer_visits(spark, data_dir, tmp_path / "store")
    assert rows(visits_df, "line_count") == [(4 * 48 + 1,)]


def test_roster_rows_are_aggregated_before_staff_join(spark, small_shop):
    tables = (read_table(spark, small_shop, name) for name in ("shifts", "staff"))
    job = overtime_alerts(stream_table(spark, small_shop, "assignments"), *tables)
    assert "first_name" not in job.updates._jdf.queryExecution().analyzed().toString()


def test_overnight_shift_retracts_overtime_alert(arrive):
    weekly_assignments = with_row_ids(
        [("R1", f"2024-02-{day}", "H1", "S1") for day in range(11, 17)]
    )
    static_tables = {name: SMALL_SHOP[name] for name in ("shifts", "staff")}
    assert arrive(
        streams.stream_overtime_alerts, assignments=weekly_assignments, **static_tables
    ) == [("S1", date(2024, 2, 11), date(2024, 2, 15), 36)]
    overnight_assignments = [(9, "R1", "2024-02-17", "H3", "S1")]
    assert (
        arrive(streams.stream_overtime_alerts, assignments=overnight_assignments) == []
    )


def test_deleting_only_line_retracts_daily_total(arrive):
    tables = {
        "order_lines": [(1, *make_order_line())],
        "menu_items": SMALL_SHOP["menu_items"],
    }
    upsert = (
        1,
        datetime(2024, 3, 1),
        "upsert",
        1,
        *make_order_line(at="2024-03-01 09:00:00", quantity=2),
    )
    delete = (2, datetime(2024, 3, 2), "delete", 1, *[None] * 6)
    plan = streams.stream_corrected_sales
    assert arrive(plan, order_changes=[upsert], **tables) == [
        (date(2024, 3, 1), "Hot", 1, 2, 6)
    ]
    assert arrive(plan, order_changes=[delete]) == []
    assert arrive(plan, order_changes=[upsert]) == []


@pytest.mark.parametrize(
    ("plan", "row_count"),
    [
        (streams.stream_customer_visits, 2),
        (streams.stream_trending_items, 14),
        (streams.stream_overtime_alerts, 2),
    ],
)
def test_handles_min_and_max_sentinel_dates(spark, tmp_path, plan, row_count):
    data_dir = tmp_path / "data"
    days = ["0001-01-01", "9999-12-31"]
    append_to_tables(
        data_dir,
        **{name: SMALL_SHOP[name] for name in ("menu_items", "shifts", "staff")},
    )
    for _ in range(2):
        append_to_tables(
            data_dir,
            order_lines=with_row_ids(
                [make_order_line(at=f"{day} 00:00:00") for day in days]
            ),
        )
        append_to_tables(
            data_dir,
            assignments=with_row_ids([("R1", day, "H1", "S1") for day in days * 3]),
        )
        result_df = plan(spark, data_dir, tmp_path / "store")
    assert result_df.count() == row_count


def test_reusing_target_with_different_stream_or_parameters_fails(
    spark, small_shop, tmp_path
):
    streams.stream_customer_visits(spark, small_shop, tmp_path)
    with pytest.raises(ValueError, match="another run"):
        streams.stream_loyalty_awards(spark, small_shop, tmp_path)
    with pytest.raises(ValueError, match="another run"):
        streams.stream_customer_visits(spark, small_shop, tmp_path, gap_minutes=5)


def test_stream_without_input_files_returns_no_rows(spark, tmp_path, arrive):
    (tmp_path / "data" / "order_lines.parquet").mkdir(parents=True)
    assert (
        arrive(streams.stream_hourly_sales, menu_items=SMALL_SHOP["menu_items"]) == []
    )
    assert (
        len(arrive(streams.stream_hourly_sales, order_lines=[(1, *make_order_line())]))
        == 1
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path / "data", **SMALL_SHOP | {"order_lines": [(1, *make_order_line())]}
    )
    lines_df = stream_table(spark, data_dir, "order_lines")
    menu_df = read_table(spark, data_dir, "menu_items")
    job = hourly_sales(lines_df, menu_df)
    query = job.start(tmp_path / "store", every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_to_tables(
            tmp_path / "data", order_lines=[(2, *make_order_line(quantity=4))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(Store(spark, tmp_path / "store").read(job.table), "units") == [(5,)]
