"""`python -m tickloom.llm NAME --data DIR [--output PATH]` runs a named corpus query."""

import argparse
import inspect
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import build_session
from tickloom.sources.outputs import save_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Run a named corpus query."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="save the whole result as a table at this path"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.data)
    (save_table(result, args.output) if args.output else result).show(truncate=False)


if __name__ == "__main__":
    main()
