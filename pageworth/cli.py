"""Command-line interface: `python -m pageworth JOB LOCATION [options]`.

Options are generated from each job's function signature, with `Settings` and `TriggerConfig`
expanded into their fields, so the CLI and the Python API stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from pageworth.config import PageRule, page_rules_file
from pageworth.plans import (
    audits,
    breakdowns,
    coverage,
    exports,
    journeys,
    maintenance,
    models,
    previews,
    reports,
    robustness,
    scorecards,
    stages,
    uncertainty,
)
from pageworth.session import build_session
from pageworth.streaming import jobs as streams

_MODULES = (
    reports,
    scorecards,
    stages,
    exports,
    uncertainty,
    breakdowns,
    robustness,
    journeys,
    audits,
    coverage,
    maintenance,
    previews,
    models,
    streams,
)
_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple[PageRule, ...]: page_rules_file,
}

# Help text for each job parameter and settings field.
_HELP = {
    "location": "the input: a folder, catalog:DATABASE, a store or a text export",
    "output": "folder for the files that the job hands over",
    "store": "folder for the tables that the job keeps up to date",
    "first_day": "first log day that counts",
    "last_event_day": "last day of views and clicks that counts",
    "last_visit_day": "last day of visits that counts",
    "source_tz": "zone of the logs' wall-clock times, as an offset or a name",
    "zoned_times": "what times stored with a zone are: instant, or wall_clock labelled as UTC",
    "page_rules": "JSON file with another URL scheme",
    "ok_status": "HTTP status of a page that loaded",
    "hour": "count only the views filed under this hour of each day",
    "cpc_rate": "roubles per billing unit",
    "cpc_scale": "logged price of one billing unit",
    "cpa_rate": "share of add-to-cart clicks that end up paying their commission",
    "view_grace_s": "seconds before its start from which a visit holds views",
    "session_gap_s": "longest pause within a session, in seconds",
    "min_visits": "a reported page has more visits than this",
    "min_value": "a reported page is worth more than this",
    "replicates": "resamples per bootstrap",
    "alpha": "share of a distribution that an interval leaves out",
    "max_draws": "most draws per resample, or none",
    "sample_size": "fixed number of draws per resample",
    "seed": "seed of the random draws",
    "percent": "how precisely a reliable mean is known, in percent of itself",
    "cutoff": "p-value below which a mean is reliable",
    "max_user_rows": "users with more rows are spread over tasks; changes no result",
    "profile": "folder that holds the logs' load profile, if not their own",
    "stages": "folder in which jobs keep the cleaned logs and what they derive, for later jobs",
    "resolution": "least load of a user that the profile records exactly",
    "store_days": "days in one partition of a stored table",
    "store_buckets": "hash buckets of users or pages that a stored table is partitioned by",
    "site": "read the logs whose names start with this and an underscore",
    "sites": "the sites to estimate: main, or the prefix of a site's logs",
    "sample_sizes": "the numbers of visits to try",
    "part_size": "most values in one row",
    "horizon_s": "seconds after a visit's end in which a return counts",
    "min_length": "fewest pages in a listed path",
    "min_path_visits": "fewest visits that take a listed path",
    "one_visit_in": "a listed path is taken by at least one visit in so many",
    "files_per_batch": "most files of one log to take in at once",
    "every_s": "keep running, and look for new files this often, in seconds",
    "day": "the day to look at",
    "days": "load only these days",
    "newest_day": "the latest day that is completely delivered",
    "first_day_after": "first day of the later part of the period",
    "first_scored_day": "first day to predict; the model learns from those before",
    "runs": "how many of the period's last days get a run of their own",
    "page_id": "the page id to look at, as it stands in the URL",
    "line": "a tab-separated line of page samples",
    "tag": "text to put in every row",
    "columns": "the header's names for the six fields of page statistics",
    "top": "how many leaders count",
    "graces": "the allowances to compare, in seconds",
    "max_views": "most views that a person makes in a visit",
    "level": "quantile that visit values are held down to",
    "browse_types": "page types of the funnel's first step",
    "consider_types": "page types of the funnel's second step",
    "one_in": "keep one user in so many",
    "min_share": "least share of all views that a listed page takes",
    "penalty": "weight of the squared slopes",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame-returning functions of the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(member)["return"] is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[options["job"]]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pageworth").setLevel(logging.INFO)
    try:
        job_kwargs = _build_arguments(job, options)
        result_df = job(build_session(), **job_kwargs)
        if options["save"]:
            result_df.write.parquet(options["save"])
        else:
            result_df.show(options["show"], truncate=60)
    except (AnalysisException, FileExistsError, ValueError) as exc:
        print(f"{options['job']}: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pageworth", description="What each page of a site is worth."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: Any = None
) -> None:
    """Add one option per parameter of `target`. Fields of `defaults` override its default values."""
    for parameter, type_hint in _typed_parameters(target):
        parameter = parameter.replace(
            default=getattr(defaults, parameter.name, parameter.default)
        )
        if is_dataclass(type_hint):
            _add_options(parser, type_hint, parameter.default)
            continue
        is_sequence = get_origin(type_hint) is Sequence
        parse = _get_type_parser(get_args(type_hint)[0] if is_sequence else type_hint)
        if parse is None:
            continue
        help_text = _HELP.get(parameter.name, "")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=parse, help=help_text)
            continue
        if parameter.default not in (None, ()) and parse is not page_rules_file:
            help_text += " (default: %(default)s)"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=parse,
            nargs="+" if is_sequence else None,
            default=parameter.default,
            help=help_text,
        )


def _build_arguments(target: Callable, options: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for parameter, type_hint in _typed_parameters(target):
        if is_dataclass(type_hint):
            kwargs[parameter.name] = type_hint(**_build_arguments(type_hint, options))
        elif parameter.name in options:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _typed_parameters(target: Callable) -> Iterator[tuple[inspect.Parameter, Any]]:
    type_hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        yield parameter, type_hints[name]


def _get_type_parser(type_hint: Any) -> Callable[[str], Any] | None:
    """Return the parser for a type, or None if unsupported. Optional integers accept `none`."""
    if get_origin(type_hint) is not UnionType:
        return _PARSERS.get(type_hint)
    (inner_type,) = set(get_args(type_hint)) - {NoneType}

    def optional_number(text: str) -> int | None:
        return None if text == "none" else int(text)

    return optional_number if inner_type is int else _PARSERS.get(inner_type)
