"""Run any job from the command line. Keyword-only job parameters become flags, e.g. ``as_of`` becomes ``--as-of``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from courselake.defaults import CLOCK_OPTIONS
from courselake.jobs import JOBS, Job
from courselake.session import build_session
from courselake.sources.csv_files import write_csv_export
from courselake.sources.database import Database
from courselake.streaming.runner import TriggerConfig


def day(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def database_file(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    str: {},
    str | None: {},
    date: {"type": day, "metavar": "YYYY-MM-DD|today"},
    datetime: {"type": moment, "metavar": "TIME|now"},
    DataFrame | str: {"metavar": "CSV_FILE"},
    tuple[int, int]: {"type": int, "nargs": 2, "metavar": ("FEWEST", "MOST")},
    Sequence[str]: {"nargs": "+"},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "*"},
    Database: {"type": database_file, "metavar": "JSON_FILE"},
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    type_hints = get_type_hints(job)
    needs_source = parameters["source"].default is inspect.Parameter.empty
    parser.add_argument(
        "source", nargs=None if needs_source else "?", help="the folder to read"
    )
    for name, parameter in parameters.items():
        if type_hints[name] is TriggerConfig:
            parser.add_argument(
                "--batch-bytes",
                type=int,
                default=TriggerConfig.batch_bytes,
                help="size of a micro-batch",
            )
            parser.add_argument(
                "--every",
                help="keep running and look for new files this often, such as '1 minute'",
            )
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and type_hints[name] in _ARGPARSE_KWARGS_BY_TYPE
        ):
            is_required = parameter.default is parameter.empty
            default = (
                None if is_required else CLOCK_OPTIONS.get(name, parameter.default)
            )
            help_text = None if default is None else f"default: {default}"
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                default=default,
                required=is_required,
                help=help_text,
                **_ARGPARSE_KWARGS_BY_TYPE[type_hints[name]],
            )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print this many rows of the result",
    )
    output_group.add_argument(
        "--save-parquet",
        metavar="FOLDER",
        help="write the whole result to a new folder",
    )
    output_group.add_argument(
        "--save-csv", metavar="FOLDER", help="write the whole result to a new folder"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="courselake", description="Analytics for an online-course platform."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("source")
    show_rows = options.pop("show")
    parquet_path = options.pop("save_parquet")
    csv_path = options.pop("save_csv")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("batch_bytes"), options.pop("every")
        )
    logging.basicConfig()
    logging.getLogger("courselake").setLevel(logging.INFO)

    result = JOBS[job_name](build_session(), source, **options)
    if parquet_path:
        result.write.parquet(parquet_path)
    elif csv_path:
        write_csv_export(result, csv_path)
    else:
        result.show(show_rows, truncate=60)
