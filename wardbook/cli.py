"""Command-line interface with one subcommand per named query, plus store maintenance commands."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardbook.catalog import QUERIES
from wardbook.filesystem import HadoopPath
from wardbook.operators.crosstab import MONTH, totals_last_order, pivot_to_wide
from wardbook.period import Period
from wardbook.plans.ingest.refresh import FeedStore, refresh_feeds
from wardbook.session import build_session
from wardbook.sources.csv_files import read_external_csv, write_csv
from wardbook.sources.schemas import FEEDS, Feed, columns
from wardbook.sources.store import Store
from wardbook.sources.tables import Tables
from wardbook.workspace import materialize

FILE_FLAG_COLUMNS = columns("feed file_name prelim_flag")

# argparse settings for each keyword parameter of a named query. Dates must be passed explicitly.
OPTIONS: dict[str, dict] = {
    "output_dir": {
        "required": True,
        "help": "folder for what the job publishes or keeps",
    },
    "exports_dir": {"help": "read the queue from this folder of CSV exports"},
    "start": {
        "default": None,
        "help": "first month, mm/yyyy (default: twelve months in all)",
    },
    "end": {"required": True, "help": "last month, mm/yyyy"},
    "month": {"required": True, "help": "the month to close, mm/yyyy"},
    "run_date": {"required": True, "type": date.fromisoformat, "help": "yyyy-mm-dd"},
    "run_dates": {
        "required": True,
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "in order",
    },
    "all_months": {
        "action": "store_true",
        "help": "daily reports and forms for every month",
    },
    "new_only": {"action": "store_true", "help": "count new visits only"},
    "restrict_numerator": {
        "action": "store_true",
        "help": "count eligible discharges only",
    },
    "sample_size": {"type": int, "help": "rows to draw"},
    "seed": {"type": int, "help": "seed of the draw"},
    "files_per_batch": {"type": int, "help": "the most files that one batch takes in"},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "related": {
        "type": json.loads,
        "help": 'related departments, as {"Group": ["Member", ...]}',
    },
    "horizon_days": {"type": int, "help": "days to forecast"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.period = _parse_period(arguments)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    arguments.command(build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardbook", description="Hospital activity statistics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(doc_source)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the tables and stores"
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh = add_command("refresh", _refresh_stores, _refresh_stores)
    refresh.add_argument(
        "--inbox", required=True, help="folder with a sub-folder per feed"
    )
    refresh.add_argument(
        "--flags", required=True, help=f"CSV with {', '.join(FILE_FLAG_COLUMNS)}"
    )
    refresh.add_argument("--feeds", nargs="+", choices=FEEDS, default=list(FEEDS))
    refresh.add_argument(
        "--run-no", type=int, required=True, help="rises from run to run"
    )
    refresh.add_argument(
        "--depth", type=int, default=0, help="levels of sub-folders to load"
    )
    refresh.add_argument("--csv-dir", help="also copy each store to CSV here")
    refresh.add_argument(
        "--keep-planned", action="store_true", help="retract no planned visits"
    )
    add_command("superseded", _list_superseded_files, _list_superseded_files)

    for name, query in QUERIES.items():
        _add_query_options(add_command(name, partial(_run_query, query), query), query)
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
        if name == "period":
            covers_all_dates = parameter.default is None
            parser.add_argument("--start", **OPTIONS["start"])
            parser.add_argument(
                "--end", **{**OPTIONS["end"], "required": not covers_all_dates}
            )
        else:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(flag, **{"default": parameter.default, **OPTIONS[name]})
    parser.add_argument(
        "--wide", metavar="MEASURE", help="show one measure, a column per month"
    )
    parser.add_argument(
        "--across", nargs="+", default=[MONTH], help="other labels for --wide"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to show if it is not saved"
    )


def _parse_period(arguments: argparse.Namespace) -> Period | None:
    start = getattr(arguments, "start", None)
    end = getattr(arguments, "end", None)
    if start and not end:
        raise ValueError("--start needs --end")
    return Period.of_months(start, end) if end else None


def _run_query(
    query: Callable[..., DataFrame], spark: SparkSession, arguments: argparse.Namespace
) -> None:
    if arguments.save and HadoopPath(spark, arguments.save).exists():
        raise SystemExit(f"{arguments.save} exists already")
    query_params = inspect.signature(query).parameters
    query_kwargs = {
        name: value for name, value in vars(arguments).items() if name in query_params
    }
    result = query(spark, **query_kwargs)
    if arguments.wide:
        result = _pivot_report(result, arguments.wide, arguments.across)
    result = result.orderBy(
        *totals_last_order([f"`{name}`" for name in result.columns])
    )
    if not arguments.save:
        result.show(arguments.rows, truncate=False)
    elif arguments.format == "csv":
        write_csv(result, arguments.save)
    else:
        result.write.parquet(arguments.save)


def _pivot_report(
    report: DataFrame, measure: str, pivot_cols: Sequence[str]
) -> DataFrame:
    """Pivot one measure on ``pivot_cols``. Measures are counts, ratios and their formatted text."""
    measures = [
        name
        for name, data_type in report.dtypes
        if data_type in ("bigint", "double") or name.endswith("_text")
    ]
    if not set(pivot_cols) <= set(report.columns) or measure not in measures:
        requirement = (
            f"a report by {', '.join(pivot_cols)} and one of: {', '.join(measures)}"
        )
        raise SystemExit(f"--wide needs {requirement}")
    group_cols = [
        name for name in report.columns if name not in (*pivot_cols, *measures)
    ]
    report = materialize(report)
    keys = map(
        tuple,
        report.select(*pivot_cols)
        .distinct()
        .orderBy(*totals_last_order(pivot_cols))
        .collect(),
    )
    names = {
        key: " / ".join(str(part) for part in key if part is not None) for key in keys
    }
    headers = {key: name or "Total" for key, name in names.items()}
    return pivot_to_wide(report, group_cols, measure, headers, pivot_cols)


def _refresh_stores(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the new and preliminary archives in the inbox into the feeds' stores.

    A store that does not exist yet is seeded from its table in the data folder, if there is one.
    """
    data_dir = arguments.data_dir

    def get_feed_store(feed: Feed) -> FeedStore:
        initial_data = Tables(spark, data_dir).opening(feed.table)
        return FeedStore.under(
            spark,
            feed,
            data_dir,
            opening=initial_data,
            keep_planned=arguments.keep_planned,
        )

    stores = [get_feed_store(FEEDS[name]) for name in arguments.feeds]
    flags = read_external_csv(spark, arguments.flags, FILE_FLAG_COLUMNS)
    refresh_feeds(
        stores,
        arguments.inbox,
        flags,
        arguments.run_no,
        arguments.csv_dir,
        arguments.depth,
    )


def _list_superseded_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List paths no longer referenced by the stores in a data folder or stream output folder."""
    for store_path in HadoopPath(spark, arguments.data_dir).folders_of(
        "{*,*/*}/commits"
    ):
        for path in Store(spark, store_path, schema={}).superseded():
            print(path)
