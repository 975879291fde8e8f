from datetime import date

import pytest

from barsmith.cli import build_parser, run
from barsmith.jobs import discover_jobs
from barsmith.plans.master import security_master
from tests.tables import report

TODAY = date(2030, 1, 2)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        build_parser(TODAY).parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
    assert "read_table" not in help_text


def test_run_date_defaults_to_today_and_can_be_overridden():
    parser = build_parser(TODAY)
    assert parser.parse_args(["full_refresh", "tables"]).run_date == TODAY
    assert parser.parse_args(
        ["full_refresh", "tables", "--run-date", "20120314"]
    ).run_date == date(2012, 3, 14)
    assert parser.parse_args(["scheduled_refresh", "tables"]).run_dates == (TODAY,)
    backfill_args = parser.parse_args(
        ["scheduled_refresh", "tables", "--run-dates", "2012-03-01"]
    )
    assert backfill_args.run_dates == [date(2012, 3, 1)]


def test_runs_job_with_cli_options(spark, small_market, tmp_path, output):
    result_path = str(tmp_path / "result")
    argv = [
        "security_master",
        small_market,
        "--output",
        output,
        "--result",
        result_path,
    ]
    run(spark, build_parser(TODAY).parse_args(argv))
    assert (
        spark.read.parquet(result_path).count()
        == report(output, "master_20300102")["row_count"]
        > 0
    )
