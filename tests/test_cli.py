from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_matches_sql
from tillhouse import cli
from tillhouse.jobs import JOBS
from tillhouse.plans.reports_sql import MONTHLY_REVENUE


def test_help_shows_docstring_for_every_job(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_arguments_are_converted_to_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        "run_report_library star --names a b --year 2018 --as-of 2018-06-30".split()
    )
    assert (args.data_dir, args.names, args.year, args.as_of) == (
        "star",
        ["a", "b"],
        2018,
        date(2018, 6, 30),
    )
    args = parse_args("live_monitor_kpis star --follow --refresh-seconds 0.5".split())
    assert (args.follow, args.refresh_seconds, args.output) == (True, 0.5, None)


def test_prints_or_saves_result_without_overwriting_existing_output(
    spark, awkward, tmp_path, capsys
):
    assert cli.main(["kpi_snapshot", awkward]) == 0
    assert "unique_customers" in capsys.readouterr().out
    command = ["monthly_revenue", awkward, "--save", str(tmp_path / "months")]
    assert cli.main(command) == 0
    assert_matches_sql(spark.read.parquet(command[-1]), awkward, MONTHLY_REVENUE)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main([*command, "--format", "csv"])


def test_failed_check_returns_nonzero_exit_code(spark, awkward, empty):
    assert (
        cli.main(["check_references", awkward])
        == cli.main(["audit_warehouse_totals", awkward])
        == cli.EXIT_CHECK_FAILED
    )
    assert cli.main(["check_references", empty]) == 0
