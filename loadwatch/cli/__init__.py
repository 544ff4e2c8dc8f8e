"""The `loadwatch` CLI, with one subcommand per standalone job."""

from collections.abc import Sequence

from loadwatch.cli.arguments import build_parser
from loadwatch.cli.commands import build_spark_conf
from loadwatch.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Arguments are validated before Spark starts."""
    args = build_parser().parse_args(argv)
    builder = session_builder(f"loadwatch {args.command}").config(
        map=build_spark_conf(args)
    )
    args.run(builder.getOrCreate(), args)
