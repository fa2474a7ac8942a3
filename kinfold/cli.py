"""Run any job from the command line. A job's keyword arguments become its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from kinfold.catalog import JobFunction, get_all_jobs
from kinfold.rules import PRESETS, MatchRule, Preset
from kinfold.session import get_session
from kinfold.sources import scratch
from kinfold.streaming.runner import POLL_SECONDS


def _parse_preset(name: str) -> Preset:
    if name not in PRESETS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(PRESETS)}")
    return PRESETS[name]


def _parse_match_rule(text: str) -> MatchRule:
    fields = json.loads(text).items()
    return MatchRule(**{k: tuple(v) if isinstance(v, list) else v for k, v in fields})


# Maps a job parameter's type annotation to its ``add_argument`` kwargs.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int, "nargs": "?", "const": POLL_SECONDS},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Preset: {"type": _parse_preset, "metavar": "|".join(PRESETS)},
    MatchRule: {"type": _parse_match_rule, "metavar": "JSON"},
}

_SHARED_HELP = {
    "out_dir": "the folder for the job's tables and files; without it they are discarded",
    "strict": "stop at a malformed date or number instead of loading it as null",
    "line_breaks": "whether quoted CSV cells may hold line breaks; by default they may",
    "poll_seconds": f"keep running and look for new input this often, by default {POLL_SECONDS}",
}


def _get_option_help(parameter: inspect.Parameter) -> str:
    default = parameter.default
    if isinstance(default, Preset):
        default = next(name for name, preset in PRESETS.items() if preset == default)
    elif isinstance(default, tuple):
        default = " ".join(map(str, default))
    return _SHARED_HELP.get(parameter.name, f"default: {default}")


def build_parser(
    jobs: Mapping[str, JobFunction] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to ``get_all_jobs()``."""
    parser = argparse.ArgumentParser(prog="kinfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or get_all_jobs()).items()):
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            command.add_argument(
                flag,
                default=parameter.default,
                help=_get_option_help(parameter),
                **kwargs,
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and save its result or show the first rows."""
    options = vars(args).copy()
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


def main(jobs: Mapping[str, JobFunction] | None = None) -> None:
    """Run the ``kinfold`` CLI."""
    args = build_parser(jobs).parse_args()
    logging.basicConfig()
    logging.getLogger("kinfold").setLevel(logging.INFO)
    spark = get_session()
    try:
        run(spark, args)
    finally:
        scratch.cleanup(spark)
