"""Tests for the command-line interface."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from courselake.cli import build_parser, main
from courselake.jobs import JOBS


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)])
def test_every_command_has_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: courselake" in capsys.readouterr().out


def test_flags_are_parsed_to_option_types():
    parse = build_parser().parse_args
    options = parse(
        "populate_dataset --reset --students 7 --modules 1 2 --as-of 2025-02-03".split()
    )
    assert (options.source, options.reset, options.students, options.courses) == (
        None,
        True,
        7,
        None,
    )
    assert (options.modules, options.as_of) == ([1, 2], date(2025, 2, 3))
    assert parse(
        "low_completion_courses in --threshold 0.1".split()
    ).threshold == Decimal("0.1")


def test_date_and_time_options_default_to_current_time():
    parse = build_parser().parse_args
    start_time = datetime.now(UTC)
    options = parse(["register_students", "in"])
    assert (
        start_time <= options.now <= datetime.now(UTC)
        and start_time.date() <= options.as_of <= datetime.now(UTC).date()
    )
    assert parse(["roll_forward_export", "in"]).report_date >= start_time.date()
    assert parse(
        "register_students in --now 2024-10-01T00:00Z".split()
    ).now == datetime(2024, 10, 1, tzinfo=UTC)
