"""Generate small tables of edge-case rows. All names, texts and deliberately corrupt records are synthetic.

The data is skewed: one title, one page and one contributor each account for about a third of the rows they can
occur in.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at, page_xml
from tomelens.defaults import TOPICS
from tomelens.sources.schemas import TABLE_SCHEMAS

HOT_TITLE = "Front Page"
TITLES = (
    HOT_TITLE,
    "April",
    "april",
    " April ",
    "",
    "  ",
    "None",
    "null",
    "title",
    "AC/DC & é",
    "100% + *~?",
    'It\'s "so"',
    "back\\slash\\",
    "p||q",
    "ends|",
    "#tab\there",
    "Under_score",
    "Under score",
    "東京",
    "🙂" * 21,
    "ｚ wide",
    "e\u0301clair",
    "long " * 50,
    "Help:Music",
    "Helper:Music",
    "music history",
    "HISTORY, Music!",
    "music music river",
)
CATEGORIES = tuple(
    f"Category:{name}"
    for name in ("A", "B", "C", "D", "it's", "\"'both'\"", "a\\b", "🙂", "ｚ")
)
WORDS = (
    "front",
    "page",
    "april",
    "music",
    "history",
    "river",
    "score",
    "é",
    "東京",
    "long",
    "category",
)

_LARGE_INT = 2**40
_VALID_TIMESTAMPS = (
    "2022-03-04T05:06:07Z",
    "2023-12-01T00:00:00Z",
    "2024-11-30T23:59:59Z",
)
_INVALID_TIMESTAMPS = (
    "2023-02-30T00:00:00Z",
    "2023-01-01T24:00:00Z",
    "2023-01-01 00:00:00",
    "2023-01-01T00:00:00Z\n",
    "",
    None,
)
_MALFORMED_BODIES = (
    None,
    "",
    "<html>busy</html>",
    '{"items":[{"views":1}',
    '{"items":[]} x',
    "[]",
    "7",
    '{"error":{}}',
)

# Title and text of the pages that form redirect chains and the category hierarchy.
_LINK_GRAPH_PAGES = (
    *((f"Step {step}", f"#REDIRECT [[Step_{step + 1}#part]]") for step in range(5)),
    ("Step 5", "#redirect[[Front Page|label]] [[Category:A]]"),
    ("Self", "#REDIRECT [[Self]]"),
    ("Ping", "#REDIRECT   [[Pong]]"),
    ("Pong", "#REDIRECT [[Ping]]"),
    ("Pong", "A second page under this title"),
    ("Into a loop", "#REDIRECT [[Pong]]"),
    ("Dead end", "#REDIRECT [[Nowhere]]"),
    ("Into a dead end", "#REDIRECT [[Dead end]]"),
    ("No target", "#REDIRECT [[a[b]]"),
    ("Not at the start", " #REDIRECT [[April]]"),
    ("Category:Everything", "[[Category:D]]"),
    ("Category:A", "[[Category:Everything]] [[Category:A]]"),
    ("Category:B", "[[Category:Everything|key]] [[Category:Everything]]"),
    ("Category:B", "[[Category:D]]"),
    ("Category:C", "[[Category:A]] [[Category:B]]"),
    ("Category:D", "[[Category:C]]"),
    ("Category:Far one", "[[Category:Far_two]]"),
    ("Category:Far two", "[[Category:Far one]] [[Category:Without page]]"),
)


def _skewed_choice(rng: Random, values: tuple | list) -> object:
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _with_duplicates(rng: Random, rows: list) -> list:
    """Return the rows shuffled, with 10% duplicated and the first repeated to make up about a third of the result."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_article(rng: Random) -> str | None:
    title = _skewed_choice(
        rng, (*TITLES, "Step 2", "Pong", "Nowhere", "Category:C", None)
    )
    return title.replace(" ", "_") if title and rng.random() < 0.8 else title


def _pages(rng: Random) -> list[tuple]:
    def generate_wikitext() -> str | None:
        targets = (*TITLES, *CATEGORIES, "Nowhere", "Step 0", "Category:Far one")
        templates = ("[[{}]]", "[[{}|label]]", "[[{}#part]]", "[[[{}]]]", "[[{}")
        links = (
            rng.choice(templates).format(_skewed_choice(rng, targets))
            for _ in range(rng.randrange(6))
        )
        return None if rng.random() < 0.1 else " ".join(links)

    regular_pages = [
        (title, generate_wikitext())
        for title in (*TITLES, None, None, *[HOT_TITLE] * 25)
    ]
    rows = []
    for i, (title, content) in enumerate((*regular_pages, *_LINK_GRAPH_PAGES)):
        revision = {
            "id": rng.choice((5, 5, _LARGE_INT, None)),
            "timestamp": rng.choice(_VALID_TIMESTAMPS * 3 + _INVALID_TIMESTAMPS),
            "text": content,
            "sha1": rng.choice((None, "", "0" * 31, "phoiac9h4m842xq45sp7s6u21eteeq1")),
        }
        rows.append((i - 1, title, revision))
    return _with_duplicates(rng, [*rows, (_LARGE_INT, "No revision", None)])


def _generate_chunks(rng: Random) -> list[tuple]:
    def generate_pages(count: int) -> str:
        page_ids = (*range(20), 900, _LARGE_INT + 1, None, "x9")
        rev_ids = (4, 5, 6, -1, _LARGE_INT + 1, None, "r7")
        return "".join(
            page_xml(
                _skewed_choice(rng, page_ids),
                _skewed_choice(rng, (*TITLES, None)),
                rng.choice(rev_ids),
            )
            + "\n"
            for _ in range(count)
        )

    valid_page = page_xml(901, "Two\nlines", text="a </page> and a <page> in the text")
    texts = (
        f'<pages xmlns="urn:made-up">\n<siteinfo/>\n{generate_pages(3)}',
        "",
        "<pages>\n</pages>\n",
        generate_pages(40),
        valid_page,
        valid_page + valid_page + "\r\n" + generate_pages(3) + "</pages>",
        generate_pages(2)
        + page_xml(902, "Cut between elements").removesuffix("</page>"),
        generate_pages(2) + valid_page[:40],
        valid_page[40:] + "\n" + generate_pages(2),
        valid_page[:7] + valid_page + "\n" + generate_pages(2),
        valid_page.replace("Two", "R & D")
        + "\n"
        + valid_page.replace("</text>", "</txet>")
        + "\n"
        + generate_pages(20),
    )
    return [(3 * i, text) for i, text in enumerate(texts)]


def _random_body(rng: Random, endpoint: str) -> str | None:
    def generate_pageview_item() -> dict:
        views = rng.choice((0, 3, 40, _LARGE_INT) * 6 + (None, "7", 1.5))
        return {
            "timestamp": rng.choice(("2024070100", "2024120100", "2023120100", None)),
            "views": views,
        }

    def generate_revision() -> dict:
        entry = {
            "revid": rng.choice((1, 2, 3, _LARGE_INT, None, "4")),
            "timestamp": rng.choice(_VALID_TIMESTAMPS + _INVALID_TIMESTAMPS),
        }
        return entry | rng.choice(
            (
                {"parentid": 0, "user": "A"},
                {"parentid": 1, "anon": ""},
                {"anon": None},
                {},
            )
        )

    def generate_page() -> dict:
        names = rng.choices((*CATEGORIES, None), k=rng.randrange(6))
        payloads = {
            "categories": [{"title": name} for name in names],
            "revisions": [generate_revision() for _ in names],
        }
        return {endpoint: payloads[endpoint]} if rng.random() < 0.8 else {"missing": ""}

    if rng.random() < 0.15:
        return rng.choice(_MALFORMED_BODIES)
    if endpoint == "pageviews":
        return json.dumps(
            {"items": [generate_pageview_item() for _ in range(rng.randrange(4))]}
        )
    pages = {
        page_id: generate_page()
        for page_id in ("9", "-1", "3")[: rng.choice((0, 1, 1, 1, 2, 3))]
    }
    return json.dumps(
        {"query": {"pages": pages}} | rng.choice(({}, {}, {"continue": {}})),
        ensure_ascii=False,
    )


def _random_status(rng: Random) -> int | None:
    return rng.choice((200,) * 14 + (404, 429, 503, None))


def _generate_responses(rng: Random) -> list[tuple]:
    rows = []
    for i, title in enumerate(TITLES[:5]):
        overlapping_categories = {
            "categories": [{"title": name} for name in CATEGORIES[i:]]
        }
        body = json.dumps({"query": {"pages": {"1": overlapping_categories}}})
        rows.append((i, "categories", title, None, 200, body, at("2025-01-09")))
    for response_id in rng.sample(range(_LARGE_INT, _LARGE_INT + 900), 400):
        endpoint = rng.choice(("pageviews", "pageviews", "categories", "revisions"))
        date_range = rng.choice(
            ("20241201/20241231", "20240704/20241231") * 4 + (None,)
        )
        request = (
            endpoint,
            _skewed_choice(rng, (*TITLES, "Nowhere")),
            date_range if endpoint == "pageviews" else None,
        )
        fetched_at = at("2024-12-30T23:00") + timedelta(hours=rng.randrange(3))
        rows.append(
            (
                response_id,
                *request,
                _random_status(rng),
                _random_body(rng, endpoint),
                fetched_at,
            )
        )
    return rows


def _generate_top_lists(rng: Random) -> list[tuple]:
    def generate_body(length: int) -> str:
        entries = [
            {
                "article": _random_article(rng),
                "views": rng.choice((5, _LARGE_INT, None)),
            }
            for _ in range(length)
        ]
        return json.dumps(
            {
                "items": [
                    {"articles": entries},
                    {"articles": [{"article": "Second item"}]},
                ]
            }
        )

    rows = [
        (
            0,
            "en",
            "all-access",
            date(2024, 12, 1),
            200,
            generate_body(40),
            at("2025-01-09"),
        )
    ]
    for response_id in range(1, 90):
        series_key = (
            rng.choice(("en", "simple")),
            rng.choice(("all-access", "desktop")),
        )
        day = date(2024, 11, 28) + timedelta(days=rng.randrange(8))
        body = (
            rng.choice(_MALFORMED_BODIES)
            if rng.random() < 0.1
            else generate_body(rng.randrange(15))
        )
        rows.append(
            (
                response_id,
                *series_key,
                day,
                _random_status(rng),
                body,
                at(f"2025-01-0{rng.randint(1, 3)}"),
            )
        )
    return rows


def _generate_view_log(rng: Random) -> list[tuple]:
    days = (
        "2024-06-01",
        "2024-07-03",
        "2024-07-04",
        "2024-11-03",
        "2024-11-30",
        "2024-12-01",
        "2024-12-31",
    )
    delays = (0, 60, 3_600, 48 * 3_600, 48 * 3_600 + 1, 900 * 3_600)
    rows = []
    for log_id in range(600):
        viewed_at = at(rng.choice(days)) + timedelta(
            minutes=rng.choice((0, 30, 45, 700, 1_439, 1_440))
        )
        source = (
            rng.choice(("desktop", "mobile-web", "all-access", None)),
            rng.choice(("user", "spider", None)),
        )
        page = (rng.choice(("simple", "simple", "en")), _random_article(rng))
        received_at = viewed_at + timedelta(seconds=rng.choice(delays))
        rows.append(
            (
                log_id,
                *page,
                *source,
                viewed_at,
                rng.choice((0, 1, 7, 60, 2**33, None)),
                received_at,
            )
        )
    return _with_duplicates(rng, rows)


def _generate_revision_log(rng: Random) -> list[dict]:
    rows = []
    for rev_id in rng.sample(range(1_000), 400):
        day = at(
            rng.choice(
                ("2023-05-31", "2024-07-04", "2024-11-30", "2024-12-01", "2024-12-31")
            )
        )
        edited_at = day + timedelta(
            minutes=rng.choice((0, 0, 30, 60, 61, 91, 122, 1_439))
        )
        user_id = _skewed_choice(rng, (7, 8, 9, _LARGE_INT, None, *range(20, 50)))
        rows.append(
            {
                "rev_id": rev_id,
                "page_id": _skewed_choice(
                    rng, (*range(-1, 12), 30, 31, 5_000, _LARGE_INT)
                ),
                "edited_at": edited_at,
                "user_id": user_id,
                "username": rng.choice((f"User {user_id}", "Renamed", None)),
                "sha1": rng.choice(("a", "b", "", None, *[f"text {rev_id}"] * 8)),
                "received_at": edited_at + timedelta(days=rng.choice((0, 0, 40, 600))),
            }
        )
    return _with_duplicates(rng, rows)


def _random_vector(rng: Random, dim: int = 32) -> list[float]:
    return [rng.gauss(0, 0.6) for _ in range(dim)]


def _generate_embeddings(rng: Random) -> list[tuple]:
    base_vector = _random_vector(rng, 64)
    invalid_vectors = (
        None,
        [],
        base_vector[1:],
        [0.0] * 64,
        *([value, *base_vector[1:]] for value in (None, float("nan"), float("inf"))),
    )
    rows = [
        (_random_vector(rng, 64), _skewed_choice(rng, (0, 1, 2, None)))
        for _ in range(30)
    ]
    rows += [(vector, 1) for vector in invalid_vectors]
    rows += [
        (base_vector, 8),
        (base_vector, 7),
        (base_vector, 3),
        ([-value for value in base_vector], 3),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def build(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    labels = ("music", "history", "art", None)
    return {
        "dump_chunks": _generate_chunks(rng),
        "dump_pages": _pages(rng),
        "api_responses": _generate_responses(rng),
        "top_responses": _generate_top_lists(rng),
        "view_log": _generate_view_log(rng),
        "revision_log": _generate_revision_log(rng),
        "title_lines": list(
            enumerate((*TITLES, *(_skewed_choice(rng, TITLES) for _ in range(40))))
        ),
        "labeled_titles": [
            (n, _skewed_choice(rng, TITLES), rng.choice(labels), n % 4 == 0)
            for n in range(30)
        ],
        "word_vectors": [(word, _random_vector(rng)) for word in WORDS],
        "topic_labels": [(label, _random_vector(rng)) for label in TOPICS],
        "embeddings": _generate_embeddings(rng),
    }


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write each table in ``TABLE_SCHEMAS`` as Parquet with small row groups. Tables not in ``tables`` are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
            row_group_size=100,
        )
    return str(output_dir)
