"""Round-trip tests for title files and the labeled CSV."""

import pytest

from tests.odd_tables import TITLES
from tests.support import assert_rows_equal, create_df
from tomelens.sources.text_files import (
    LABELED_SCHEMA,
    read_labeled,
    read_titles,
    write_labeled,
    write_titles,
)


def test_titles_round_trip_except_nulls_and_line_breaks(spark, tmp_path):
    write_titles(
        create_df(
            spark, "title string", [(title,) for title in (*TITLES, None, "a\r\nb")]
        ),
        str(tmp_path),
    )
    assert_rows_equal(
        read_titles(spark, str(tmp_path)), [(title,) for title in (*TITLES, "a  b")]
    )


@pytest.mark.parametrize("parts", [1, 2, 9])
def test_titles_preserve_leading_byte_order_mark(spark, tmp_path, parts):
    titles = [("\ufeffA",), ("A",), ("\ufeff",), ("\ufeff\ufeffB",)]
    write_titles(
        create_df(spark, "title string", [(None,), *titles]).repartition(parts),
        str(tmp_path),
    )
    assert_rows_equal(read_titles(spark, str(tmp_path)), titles)


def test_labeled_csv_round_trips(spark, tmp_path):
    titles = (
        *filter(None, TITLES),
        '"',
        '""',
        '\\"',
        "\\\\",
        '"||"',
        "|",
        "\ufeffA",
        "x" * 100_000,
    )
    rows = [(title, "art (0.50)") for title in titles] + [("title", "category")]
    write_labeled(create_df(spark, LABELED_SCHEMA, rows), str(tmp_path))
    assert_rows_equal(read_labeled(spark, str(tmp_path)), rows)
    assert {path.read_text().splitlines()[0] for path in tmp_path.glob("*.csv")} == {
        '"title"||"category"'
    }


def test_rerun_overwrites_only_previous_csv(spark, tmp_path):
    for title in ("First", "Second"):
        write_labeled(
            create_df(spark, LABELED_SCHEMA, [(title, "uncategorized")]), str(tmp_path)
        )
    assert_rows_equal(read_labeled(spark, str(tmp_path)), [("Second", "uncategorized")])

    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_labeled(create_df(spark, LABELED_SCHEMA, []), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
