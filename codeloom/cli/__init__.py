"""Command-line interface. Run with `python -m codeloom <command>` or through `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence

from codeloom.cli import batch, streams
from codeloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="codeloom", description="Build, publish and query code graphs with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, option_groups in (batch.COMMANDS | streams.COMMANDS).items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    arguments.run(build_session(f"codeloom {arguments.command}"), arguments)
