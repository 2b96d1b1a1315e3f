"""Parsers for API responses.

Each parser converts the ``http_status`` and ``body`` columns into a struct of an ``outcome`` and the
extracted value. A failed or unparseable response yields a null value instead of raising an error.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    forall,
    get,
    lit,
    map_values,
    struct,
    try_add,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tomelens.functions.json_objects import parse_object
from tomelens.functions.structs import bind, struct_of

PAGEVIEWS = "pageviews"
CATEGORIES = "categories"
REVISIONS = "revisions"
TOP = "top"

NO_RESPONSE = "no_response"
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"
OK = "ok"

# A variant field is non-null whenever its key is present, even if the value is a JSON null.
_KEY_PRESENCE_TYPE = VariantType()


def is_transient(status: Column) -> Column:
    """Return whether the status indicates a retryable failure: no response, throttling or a server error."""
    return status.isNull() | (status == 429) | (status >= 500)


def _parse_response(
    schema: StructType,
    is_valid: Callable[[Column], Column],
    **extractors: Callable[[Column], Column]
) -> Column:
    status = col("http_status")

    def build_result(document: Column) -> Column:
        outcome = (
            when(status.isNull(), NO_ANSWER)
            .when(status != 200, HTTP_ERROR)
            .when(document.isNull(), NOT_JSON)
            .when(~coalesce(is_valid(document), lit(False)), MALFORMED)
            .when(document["continue"].isNotNull(), INCOMPLETE)
            .otherwise(OK)
        )
        fields = (
            when(document.isNotNull(), extract(document)).alias(name)
            for name, extract in extractors.items()
        )
        return struct(outcome.alias("outcome"), *fields)

    return bind(
        when(
            status == 200,
            parse_object(col("body"), schema.add("continue", _KEY_PRESENCE_TYPE)),
        ),
        build_result,
    )


def _items_schema(**fields: DataType) -> StructType:
    return struct_of(items=ArrayType(struct_of(**fields)))


def _pages_schema(**fields: DataType) -> StructType:
    return struct_of(query=struct_of(pages=MapType(StringType(), struct_of(**fields))))


def _all_items_have_views(document: Column) -> Column:
    return forall(document["items"], lambda item: item["views"].isNotNull())


def _pages(document: Column) -> Column:
    return map_values(document["query"]["pages"])


def _has_pages(document: Column) -> Column:
    return array_size(_pages(document)) > 0


def _first_page_revisions(document: Column) -> Column:
    return get(_pages(document), 0)["revisions"]


def _count_revisions(document: Column) -> Column:
    return when(
        _has_pages(document),
        coalesce(array_size(_first_page_revisions(document)), lit(0)),
    )


def sum_views(items: Column) -> Column:
    """Sum the views in ``items``. Return 0 for an empty array, or null if any count is missing or the sum overflows."""
    return aggregate(
        items, lit(0).cast("bigint"), lambda total, item: try_add(total, item["views"])
    )


def view_total() -> Column:
    """Extract ``views``, the total view count across all items."""
    return _parse_response(
        _items_schema(views=LongType()),
        _all_items_have_views,
        views=lambda body: sum_views(body["items"]),
    )


def parse_view_items() -> Column:
    """Extract ``items``, each with its timestamp and views; null if any item lacks a view count."""
    return _parse_response(
        _items_schema(timestamp=StringType(), views=LongType()),
        _all_items_have_views,
        items=lambda body: when(_all_items_have_views(body), body["items"]),
    )


def category_list() -> Column:
    """Extract ``categories``, the names from the last page with a category list; empty if no page has one."""

    def extract_names(document: Column) -> Column:
        category_lists = array_compact(_pages(document)["categories"])
        last_list = try_element_at(category_lists, lit(-1))
        return coalesce(
            array_compact(last_list["title"]), array().cast("array<string>")
        )

    return _parse_response(
        _pages_schema(categories=ArrayType(struct_of(title=StringType()))),
        _has_pages,
        categories=extract_names,
    )


def edit_count() -> Column:
    """Extract ``edits``, the first page's revision count; 0 if the API does not find the title."""
    schema = _pages_schema(revisions=ArrayType(struct_of(revid=LongType())))
    return _parse_response(
        schema,
        _has_pages,
        edits=lambda document: _count_revisions(document).cast("bigint"),
    )


def parse_revision_list() -> Column:
    """Extract the first page's ``revisions``. ``anon`` is non-null for anonymous edits."""
    revision_schema = struct_of(
        revid=LongType(),
        parentid=LongType(),
        user=StringType(),
        anon=_KEY_PRESENCE_TYPE,
        timestamp=StringType(),
    )
    return _parse_response(
        _pages_schema(revisions=ArrayType(revision_schema)),
        _has_pages,
        revisions=_first_page_revisions,
    )


def parse_history_part() -> Column:
    """Extract the first page's ``revisions`` count and ``oldest_edit``, plus the ``continuation`` token, if any."""

    def extract_oldest_edit(document: Column) -> Column:
        return array_min(
            _first_page_revisions(document)["timestamp"].try_cast(
                "array<timestamp_ltz>"
            )
        )

    return _parse_response(
        _pages_schema(revisions=ArrayType(struct_of(timestamp=StringType()))),
        _has_pages,
        revisions=_count_revisions,
        oldest_edit=extract_oldest_edit,
        continuation=lambda document: try_variant_get(
            document["continue"], "$.rvcontinue", "string"
        ),
    )


def parse_page_outcome() -> Column:
    """Parse only the outcome of a categories or revisions response, without materializing its arrays."""
    return _parse_response(_pages_schema(title=StringType()), _has_pages)


def top_list() -> Column:
    """Extract the first item's ``articles``, each with its name and views, in rank order."""

    def extract_articles(document: Column) -> Column:
        return get(document["items"], 0)["articles"]

    schema = _items_schema(
        articles=ArrayType(struct_of(article=StringType(), views=LongType()))
    )
    return _parse_response(
        schema,
        lambda body: extract_articles(body).isNotNull(),
        articles=extract_articles,
    )
