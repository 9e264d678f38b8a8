"""Run a corpus query over a folder of Parquet tables: python -m tallymill.llm NAME DATA_DIR."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import queries
from tallymill.session import build_session


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the corpus query functions, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and show the result or write it to Parquet."""
    queries_by_name = find_queries()
    parser = argparse.ArgumentParser(prog="tallymill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--out", help="a new Parquet folder; without it, rows are shown"
        )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
