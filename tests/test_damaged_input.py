"""Fuzz tests comparing Spark with Python's parsers on randomly corrupted XML records and JSON response bodies."""

import json
import re
from random import Random
from xml.etree import ElementTree

import pytest

from tests.support import create_df, page_xml
from tomelens.functions import answers
from tomelens.sources import records
from tomelens.sources.schemas import CORE_SCHEMA, PAGE_SCHEMA, TITLE_SCHEMA


def corrupted_variants(text, token_pattern, noise_tokens):
    """Return variants of the text with one or two tokens dropped, duplicated or replaced."""
    rng = Random(0)
    tokens = re.findall(token_pattern, text)
    variants = set()
    for _ in range(4_000):
        mutated = list(tokens)
        for index in rng.sample(range(len(mutated)), rng.randint(1, 2)):
            mutated[index] = rng.choice(
                ("", mutated[index] * 2, rng.choice(tokens), rng.choice(noise_tokens))
            )
        variants.add("".join(mutated))
    return sorted(variants)


def inner_text(element):
    """Return the element's text, preserving child elements as markup."""
    if element is None:
        return None
    children = (
        ElementTree.tostring(child, "unicode", short_empty_elements=False)
        for child in element
    )
    return (element.text or "") + "".join(children)


def parse_record(text):
    """Parse an XML page record into an (error code, page ID, title) tuple."""
    try:
        page = ElementTree.fromstring(text)
        page_id = inner_text(page.find("id"))
        return (
            None,
            None if page_id is None else int(page_id),
            inner_text(page.find("title")),
        )
    except ElementTree.ParseError:
        return "ill_formed", None, None
    except ValueError:
        return "bad_page_id", None, None


@pytest.mark.parametrize(
    "schema", [TITLE_SCHEMA, CORE_SCHEMA, PAGE_SCHEMA], ids=["title", "core", "page"]
)
def test_corrupted_xml_parsing_matches_python(spark, schema):
    inner_xml = page_xml(12, "A & b").removeprefix("<page>").removesuffix("</page>")
    noise_tokens = (
        "&",
        "<",
        ">",
        "<minor/>",
        "<page>",
        "<!-- c -->",
        "&#0;",
        "]]>",
        "\x01",
    )
    texts = [
        f"<page>{variant}</page>"
        for variant in corrupted_variants(inner_xml, r"<[^>]*>|[^<]+", noise_tokens)
    ]
    rows = records.read_archived_records(
        create_df(spark, "dump_chunks", enumerate(texts)), schema
    ).collect()
    parsed = {
        texts[row.chunk_no]: (
            (row.fault, None, None) if row.fault else (None, row.id, row.title)
        )
        for row in rows
    }
    assert [
        (text, parsed[text]) for text in texts if parsed[text] != parse_record(text)
    ] == []


def get_typed_field(obj, key, expected_type):
    value = obj.get(key) if isinstance(obj, dict) else None
    return value if type(value) is expected_type else None


def get_pages(document):
    return list(
        (
            get_typed_field(get_typed_field(document, "query", dict), "pages", dict)
            or {}
        ).values()
    )


def total_views(document):
    items = get_typed_field(document, "items", list)
    counts = [get_typed_field(item, "views", int) for item in items or []]
    return None if items is None or None in counts else sum(counts)


def count_edits(document):
    return next(
        (
            len(get_typed_field(page, "revisions", list) or [])
            for page in get_pages(document)
        ),
        None,
    )


def has_duplicate_keys(body):
    """Return whether the body is JSON with duplicate object keys, whose meaning the standard leaves undefined."""
    objects = []
    try:
        json.loads(body, object_pairs_hook=objects.append)
    except ValueError:
        return False
    return any(len(dict(pairs)) < len(pairs) for pairs in objects)


def parse_body(body, extract_value):
    try:
        document = json.loads(body)
    except ValueError:
        return True, None
    return (
        (False, extract_value(document)) if isinstance(document, dict) else (True, None)
    )


@pytest.mark.parametrize(
    ("reader", "read", "body"),
    [
        (
            answers.view_total,
            total_views,
            '{"a":[],"items":[{"views":3},{"b":[],"views":4}],"c":1}',
        ),
        (
            answers.edit_count,
            count_edits,
            '{"query":{"pages":{"9":{"revisions":[{"revid":1},{}]},"3":{}}},"c":1}',
        ),
        (
            answers.edit_count,
            count_edits,
            '{"query":{"pages":{"9":{"revisions":[]},"3":{"revisions":[{}]}}}}',
        ),
    ],
    ids=["views", "edits", "no edits"],
)
def test_corrupted_json_parsing_matches_python(spark, reader, read, body):
    noise_tokens = (
        "null",
        "true",
        "1.5",
        "-0",
        "01",
        '"x"',
        "[]",
        "[[1]]",
        "{}",
        " ",
        "\n",
        "'",
        "\\",
        "//",
    )
    bodies = corrupted_variants(body, r'\{[^{}\[\]]*\}|\[\]|"\w*"|.', noise_tokens)
    responses_df = create_df(
        spark,
        "http_status int, body string",
        [(200, body) for body in bodies if not has_duplicate_keys(body)],
    )
    rows = responses_df.select("body", reader()).collect()
    parsed = [
        (body, (outcome == answers.NOT_JSON, value)) for body, (outcome, value) in rows
    ]
    assert [
        (body, result) for body, result in parsed if result != parse_body(body, read)
    ] == []
