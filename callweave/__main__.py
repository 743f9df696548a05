"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
from pkgutil import resolve_name
from textwrap import indent

from callweave import session
from callweave.jobs import discover_jobs


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` job option. Values are JSON or plain text; ``model`` also accepts ``module:object``."""
    name, _, value = text.partition("=")
    if name == "model" and ":" in value:
        return name, resolve_name(value)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("source", help="the folder of exported tables")
    run_parser.add_argument(
        "--target", help="the folder to write to; without it, writes are a dry run"
    )
    run_parser.add_argument(
        "--option",
        "-o",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    run_parser.add_argument(
        "--result",
        help="a new folder for the job's result as Parquet; without it, some rows are shown",
    )
    run_parser.set_defaults(command=_run_job)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        options = [
            p.name
            for p in inspect.signature(job).parameters.values()
            if p.kind is p.KEYWORD_ONLY
        ]
        print(f"{name}({', '.join(options)})\n{indent(inspect.getdoc(job), '    ')}\n")


def _run_job(arguments: argparse.Namespace) -> None:
    spark = session.start(arguments.job)
    result_df = discover_jobs()[arguments.job](
        spark, arguments.source, arguments.target, **dict(arguments.option)
    )
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=40)


def main(argv: list[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


if __name__ == "__main__":
    main()
