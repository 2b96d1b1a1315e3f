"""Schemas for dump pages and stored tables."""

from pyspark.sql.types import LongType, StringType

from tomelens.functions.structs import struct_of

_ID = LongType()
_TEXT = StringType()

# Fields of a <page> record. XML parsing has no column pruning, so jobs that need fewer fields use a narrower schema.
PAGE_SCHEMA = struct_of(
    id=_ID,
    title=_TEXT,
    revision=struct_of(
        id=_ID,
        parentid=_ID,
        timestamp=_TEXT,
        comment=_TEXT,
        contributor=struct_of(username=_TEXT, id=_ID),
        model=_TEXT,
        format=_TEXT,
        text=_TEXT,
        sha1=_TEXT,
    ),
)
CORE_SCHEMA = struct_of(id=_ID, title=_TEXT, revision=struct_of(timestamp=_TEXT))
TITLE_SCHEMA = struct_of(id=_ID, title=_TEXT)

# The position of a record in a dump; sorting by these columns restores file order.
POSITION_SCHEMA = struct_of(
    chunk_no=LongType(), file=_TEXT, split=LongType(), serial=LongType()
)
RECORD_ORDER = tuple(POSITION_SCHEMA.names)

QUARANTINE_SCHEMA = struct_of(file=_TEXT, fault=_TEXT, raw=_TEXT)

TABLE_SCHEMAS = {
    "dump_chunks": "chunk_no bigint, xml_text string",
    "dump_pages": PAGE_SCHEMA,
    "api_responses": (
        "response_id bigint, endpoint string, title string, date_range string, "
        "http_status int, body string, fetched_at timestamp"
    ),
    "top_responses": (
        "response_id bigint, project string, access string, list_date date, "
        "http_status int, body string, fetched_at timestamp"
    ),
    "view_log": (
        "log_id bigint, project string, article string, access string, agent string, "
        "viewed_at timestamp, views bigint, received_at timestamp"
    ),
    "revision_log": (
        "rev_id bigint, page_id bigint, parentid bigint, edited_at timestamp, user_id bigint, "
        "username string, edit_comment string, sha1 string, received_at timestamp"
    ),
    "title_lines": "line_no bigint, title string",
    "labeled_titles": "label_id bigint, title string, label string, held_out boolean",
    "word_vectors": "word string, embedding array<float>",
    "topic_labels": "label string, embedding array<float>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
