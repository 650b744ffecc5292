"""Run a corpus query from the command line, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = getmembers(
        queries,
        lambda member: isfunction(member) and member.__module__ == queries.__name__,
    )
    queries_by_name = {
        name: function for name, function in functions if not name.startswith("_")
    }
    parser = ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("corpus", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
