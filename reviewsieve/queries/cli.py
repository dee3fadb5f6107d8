"""CLI for running a predefined query by name: ``python -m reviewsieve.queries NAME DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewsieve.queries import (
    curation,
    learned,
    moderation,
    quality,
    reading,
    streams,
    summaries,
    upkeep,
    versions,
)
from reviewsieve.session import command_line_session

_MODULES = (
    curation,
    reading,
    moderation,
    versions,
    summaries,
    quality,
    upkeep,
    streams,
    learned,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries = get_queries_by_name()
    parser = argparse.ArgumentParser(
        prog="python -m reviewsieve.queries",
        description="Run a ready-made query over a folder of Parquet tables.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of the names below"
    )
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet (default: print some rows)",
    )
    args = parser.parse_args(argv)

    result_df = queries[args.query](command_line_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
