"""Command-line interface."""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tomelens.cli.arguments import build_parser
from tomelens.cli.commands import UsageError
from tomelens.session import build_session
from tomelens.storage import save_new, scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, show its result and return the exit code.

    If ``spark`` is not provided, a new session is created and stopped on exit.
    """
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tomelens").setLevel(logging.INFO)
    session = spark or build_session(options.master)
    try:
        with scratch_scope(session):
            result = options.run(session, options)
            if options.save:
                result = save_new(result, options.save)
            result.show(options.show, truncate=not options.wide)
    except (FileNotFoundError, FileExistsError, UsageError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0
