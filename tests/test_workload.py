"""Tests for the standard report workload and the CLI."""

import pytest

from tests.support import rows
from tillbook.cli import main
from tillbook.plans.catalog import PLANS
from tillbook.plans.workload import run_all_reports


def test_cli_lists_every_plan(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )


def test_cli_describes_every_plan(capsys):
    for name in PLANS:
        main(["describe", name])
    stdout = capsys.readouterr().out
    assert stdout.count("Parameters: ") == len(PLANS)
    assert "Parameters: remove_below=5, low=10, high=15, min_revenue=40" in stdout


def test_cli_passes_parameters_and_writes_output(spark, small_shop, tmp_path):
    settings = ["--set", "as_of=2024-02-20", "--set", "ignore_anonymous=true"]
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "lapsed_customers",
            "--data",
            small_shop,
            "--output",
            output_dir,
            *settings,
        ]
    )
    assert rows(spark.read.parquet(output_dir)) == [("Max", True)]


def test_cli_starts_stream_without_input_files(spark, tmp_path, capsys):
    (tmp_path / "order_lines.parquet").mkdir()
    command = ["run", "stream_customer_visits", "--data", str(tmp_path)]
    main([*command, "--set", f"target={tmp_path / 'visits'}"])
    assert "visit_start" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["stream_customer_visits"])
def test_cli_rejects_job_without_target(small_shop, capsys, job):
    with pytest.raises(SystemExit):
        main(["run", job, "--data", small_shop])
    assert "needs --set target=" in capsys.readouterr().err


def test_cli_runs_sql_on_tables_and_views(spark, small_shop, capsys):
    query = "SELECT max(revenue) FROM category_revenue JOIN menu_items USING (item_cat)"
    main(["sql", query, "--data", small_shop])
    assert "57.50" in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT min(total_worked_hours) FROM Weekly_Hours",
            "--data",
            small_shop,
        ]
    )
    assert "-16" in capsys.readouterr().out
