"""Test helpers for building small inputs, running SQL over a data directory, and comparing results."""

import bz2
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tomelens.sources.schemas import TABLE_SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a table name. Columns missing from a dict row are null."""
    resolved_schema = TABLE_SCHEMAS.get(schema, schema)
    spark_schema = (
        StructType.fromDDL(resolved_schema)
        if isinstance(resolved_schema, str)
        else resolved_schema
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def page_xml(
    page_id: object, title: str | None, rev_id: object = 1, text: str = "body"
) -> str:
    """Return a multiline ``<page>`` record with no trailing newline. An ID or title of None omits that element."""

    def format_element(tag: str, value: object) -> str:
        return "" if value is None else f"<{tag}>{escape(str(value))}</{tag}>"

    return (
        f"<page>\n  {format_element('title', title)}<ns>0</ns>{format_element('id', page_id)}\n"
        f"  <revision>{format_element('id', rev_id)}<timestamp>2024-12-05T10:00:00Z</timestamp>\n"
        "    <contributor><username>Editor</username><id>77</id></contributor>\n"
        f'    <text bytes="4" xml:space="preserve">{escape(text)}</text>\n'
        "  </revision>\n</page>"
    )


def write_dump(output_dir: Path, chunks: Mapping[int, str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for chunk_id, text in chunks.items():
        (output_dir / f"chunk-{chunk_id}.xml.bz2").write_bytes(
            bz2.compress(text.encode(), 1)
        )
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage that ran in the block."""
    sc = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    attempts = map(
        sc.statusStore().lastStageAttempt,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    stages.extend(attempt for attempt in attempts if attempt.numCompleteTasks())


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: ([repr(v) for v in row if not isinstance(v, float)], repr(row)),
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_rows_equal(actual, collect_sorted_rows(expected))
