"""Tests for the dump index, link table, topic export and search index, using synthetic pages."""

import bz2
from xml.etree import ElementTree

import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    page_xml,
    collect_sorted_rows,
    write_dump,
)
from tomelens.cli import main
from tomelens.jobs import search
from tomelens.jobs.dump_files import index_dump
from tomelens.jobs.link_store import LinkStore
from tomelens.jobs.topic_dumps import export_by_topic, read_export
from tomelens.learning.topic_models import PretrainedTopicModel
from tomelens.storage import Output


def test_dump_index_returns_exact_byte_ranges(spark, tmp_path, both_readers):
    pages = [
        page_xml(1, "é"),
        page_xml(2, "Cut")[:30] + page_xml(3, "C"),
        page_xml(None, None),
    ]
    content = f"\ufeff<pages>{pages[0]} </page>\n{pages[1]}{pages[2]}<page>".encode()
    (tmp_path / "any name.bz2").write_bytes(
        bz2.compress(content[:2]) + bz2.compress(content[2:])
    )
    index = (
        index_dump(spark, str(tmp_path / "any name.bz2"), Output(str(tmp_path)))
        .orderBy("position")
        .collect()
    )
    assert [
        content[row.start_offset :][: row.size_bytes].decode() for row in index
    ] == pages
    assert [(row.position, row.id, row.broken) for row in index] == [
        (1, 1, False),
        (2, None, True),
        (3, None, False),
    ]


def test_link_update_applies_only_newer_revisions_and_is_idempotent(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path / "links"))
    store.reset(
        create_df(
            spark,
            "dump_pages",
            [(n, "T", {"id": 5, "text": "[[Kept]] [[Category:Old]]"}) for n in (1, 2)],
        )
    )
    revisions = [
        (1, 6, "[[Kept|x]] [[R_&_D#y]] [[#z]]"),
        (1, 6, "[[Later]]"),
        (2, 5, ""),
    ]
    revisions += [(3, 1, "[[A]]"), (4, None, "[[A]]")]
    dump = write_dump(
        tmp_path / "dump",
        {1: "".join(page_xml(n, "T", rev_id, text) for n, rev_id, text in revisions)},
    )
    changes = [
        (1, "R & D", "link", "added"),
        (1, "Category:Old", "category", "removed"),
        (3, "A", "link", "added"),
    ]
    assert_rows_equal(store.update(dump), changes)
    assert store.update(dump).isEmpty()
    assert_rows_equal(
        store.read().drop("kind"),
        [(1, "Kept"), (1, "R & D"), (2, "Kept"), (2, "Category:Old"), (3, "A")],
    )


def test_export_round_trips_and_overwrites_only_previous_export(spark, tmp_path):
    texts = [None, "", " ", "\n", " a\r\nb\rc\t ", "</page><page> &amp; ]]> <!--"]
    texts += ["\x85\u2028\U0001f600", "a\x00\ufffe"]
    rows = [
        (n, "T", {"text": text, "contributor": {"username": text}})
        for n, text in enumerate(texts)
    ]
    topic = "R+D: 100% é/x"
    model = PretrainedTopicModel(
        lambda: lambda titles, _: [[1.0]] * len(titles), [topic]
    )
    export_by_topic(
        create_df(spark, "dump_pages", [(99, None, None)]), model, str(tmp_path)
    )
    export_by_topic(create_df(spark, "dump_pages", rows * 2), model, str(tmp_path))

    result_df = read_export(spark, str(tmp_path)).select(
        "topic", "revision.text", "revision.contributor.username"
    )
    assert_rows_equal(
        result_df, [(topic, text, text) for text in (*texts[:-1], "a\ufffd\ufffd")]
    )
    roots = [
        ElementTree.fromstring(bz2.decompress(path.read_bytes()))
        for path in tmp_path.glob("*/*.xml.bz2")
    ]
    assert [(root.tag, page.tag) for root in roots for page in root] == [
        ("pages", "page")
    ] * len(texts)
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_by_topic(create_df(spark, "dump_pages", []), model, str(tmp_path))


def test_search_ranks_rare_terms_and_short_pages_higher(spark, tmp_path):
    texts = ["common rare", "common common", "common " + "filler " * 9, "other", None]
    table_path = str(tmp_path / "pages")
    index_path = str(tmp_path / "index")
    create_df(
        spark, "dump_pages", [(n, "T", {"text": text}) for n, text in enumerate(texts)]
    ).write.parquet(table_path)
    assert (
        main(["index-words", table_path, index_path], spark)
        == main(["search", index_path, "42"], spark)
        == 0
    )
    assert collect_sorted_rows(
        search.search(spark, index_path, "Common, RARE!").drop("score")
    ) == [(1, 0), (2, 1), (3, 2)]
