"""CLI argument definitions. Each command's help text comes from its function's docstring."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import UTC, date, datetime

from tomelens import defaults
from tomelens.cli import commands
from tomelens.plans.catalog import QUERIES
from tomelens.sources.transports import HttpTransport


def _dump(parser: ArgumentParser) -> None:
    parser.add_argument("dump", help="a dump file, or a folder of *.xml*.bz2 files")


def _table(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="a Parquet file or folder")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("output", help="folder for the results")


def _tables(parser: ArgumentParser) -> None:
    parser.add_argument("--tables", help="folder of the stored tables")


def _extent(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--limit", type=int, help="a trial run with the first LIMIT titles only"
    )
    parser.add_argument(
        "--ask-again",
        action="store_true",
        help="fetch new answers even where some have landed",
    )


def _lookups(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-day", type=date.fromisoformat, default=defaults.REPORT_PERIOD.first
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, default=defaults.REPORT_PERIOD.last
    )
    parser.add_argument(
        "--lookup-project",
        default=defaults.LOOKUP_PROJECT,
        help="edition for categories and edits",
    )


def _service(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "responses", "Taken from --tables, or else fetched into --landing."
    )
    group.add_argument(
        "--landing",
        help="table of fetched responses; name it again to resume or reuse a run",
    )
    group.add_argument(
        "--metrics-url",
        help="address that page-view and top-list paths are appended to",
    )
    group.add_argument(
        "--query-url",
        help="address for category and revision queries; may hold {project}",
    )
    group.add_argument(
        "--agent", help="the User-Agent header, with a way to contact you"
    )
    group.add_argument(
        "--timeout",
        type=float,
        default=HttpTransport.timeout,
        help="seconds to wait for an answer",
    )
    group.add_argument(
        "--max-parallel",
        type=int,
        default=HttpTransport.max_parallel,
        help="requests at a time",
    )
    group.add_argument(
        "--views-project", default=defaults.DUMP_PROJECT, help="edition for page views"
    )
    group.add_argument(
        "--access",
        default=defaults.ALL_ACCESS,
        help="access method for page views and top lists",
    )


def _analyses(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "analyses", "Without any of the first five switches, all are on."
    )
    for name in commands.SWITCHES:
        group.add_argument(f"--{name.replace('_', '-')}", action="store_true")
    group.add_argument(
        "--normalize-trends",
        action="store_true",
        help="read the top list's underscores as blanks",
    )
    group.add_argument(
        "--trend-date", type=date.fromisoformat, default=defaults.TREND_DATE
    )
    group.add_argument(
        "--trend-project",
        default=defaults.LOOKUP_PROJECT,
        help="edition for the top list",
    )


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )


def _month(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--month", type=date.fromisoformat, help="any day of the only month to replace"
    )


def _chunk_size(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-bytes",
        type=int,
        default=defaults.CHUNK_BYTES,
        help="uncompressed size of a chunk",
    )


def _start_from(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start-from", help="first reset the table to this Parquet table of pages"
    )


def _titles(parser: ArgumentParser) -> None:
    parser.add_argument(
        "titles", help="a text file with one title per line, or a folder of them"
    )


def _words(parser: ArgumentParser) -> None:
    parser.add_argument("words", help="what to look for")


def _model(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "model", "By default the word vectors and topics in --tables."
    )
    group.add_argument(
        "--transformer",
        help="name or folder of an entailment model; needs the transformers package",
    )
    group.add_argument(
        "--classifier", help="output folder of the train command; also needs --tables"
    )


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAMS)
    parser.add_argument(
        "inbox",
        help="folder in which files arrive; for activity, in view_log/ and revision_log/",
    )
    parser.add_argument(
        "--every", help="keep running with a batch every so often, as in '5 minutes'"
    )
    parser.add_argument("--max-files", type=int, help="files per batch")


def _query(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument("tables", help="folder of the stored tables")
    parser.epilog = "\n".join(
        f"{name:28} {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )


_COMMANDS: dict[Callable, tuple[Callable[[ArgumentParser], None], ...]] = {
    commands.pages: (_dump, _output),
    commands.insights: (
        _dump,
        _output,
        _tables,
        _service,
        _extent,
        _lookups,
        _analyses,
    ),
    commands.half_year: (_dump, _output, _tables, _service, _extent, _as_of),
    commands.refresh: (_tables, _service, _lookups),
    commands.histories: (_tables, _service, _lookups),
    commands.index: (_dump, _output),
    commands.index_words: (_table, _output),
    commands.search: (_table, _words),
    commands.links: (_dump, _output, _start_from),
    commands.export: (_table, _output, _tables, _model),
    commands.split: (_dump, _output, _chunk_size),
    commands.audit: (_dump,),
    commands.land: (_dump, _output),
    commands.merge: (_dump, _output, _start_from),
    commands.validate: (_table, _output),
    commands.rechunk: (_table, _output, _chunk_size),
    commands.health: (_table, _output),
    commands.compact: (_table, _output),
    commands.monthly: (_table, _output, _month),
    commands.categorize: (_titles, _output, _tables, _model),
    commands.train: (_output, _tables),
    commands.watch: (_stream, _output, _tables, _model),
    commands.query: (_query,),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tomelens",
        description="Analytics for encyclopedia page dumps on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, argument_groups in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the whole result as a new Parquet folder",
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="rows of the result to print"
        )
        subparser.add_argument(
            "--wide", action="store_true", help="print long values in full"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser
