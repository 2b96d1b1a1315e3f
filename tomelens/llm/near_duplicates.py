"""Near-duplicate detection using an exact metric-space Jaccard join on word shingles.

Each text is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased; a shorter
text is a single shingle. Shingles are compared by 64-bit hash. Two documents are linked if their
Jaccard similarity is at least ``threshold``. Identical texts are deduplicated before the join.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tomelens.llm.frames import (
    TEXT_KEY,
    join_on_text_key,
    unique_column_name,
    stage,
    stage_result,
)
from tomelens.llm.metric_join import REGION_BYTES, join_regions
from tomelens.llm.regions import assign_initial_regions, profile_texts
from tomelens.operators.components import connected_components
from tomelens.operators.relational import lookup, coalesce_zero

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    region_bytes: int,
    spanning: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts and the similarity edges between their nodes."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = profile_texts(docs, shingle_words, exact_threshold)
    return texts, join_regions(
        assign_initial_regions(texts), exact_threshold, spanning, region_bytes
    )


def _summarize_components(texts: DataFrame, edges: DataFrame) -> DataFrame:
    with_roots = texts.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = stage(
        with_roots.select(TEXT_KEY, "n_shingles", "root", "first_id", "copies")
    )
    component_stats = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    return lookup(with_roots, component_stats, "root", "inner").drop(
        "first_id", "copies"
    )


def _find_components(
    docs: DataFrame, shingle_words: int, threshold: float, region_bytes: int
) -> DataFrame:
    """Return ``n_shingles`` per text key, with the ``root``, smallest id and row count of its connected component."""
    return stage_result(
        docs.sparkSession,
        lambda: _summarize_components(
            *_similarity_join(
                docs, shingle_words, threshold, region_bytes, spanning=True
            )
        ),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``component_size``.

    Texts that are null or have no words are never linked. Duplicate rows count as copies. Null ids are
    ignored, so ``component_id`` is null only if all ids in the component are. Long texts are not split.
    Output columns overwrite existing columns of the same name and don't depend on ``region_bytes``.
    """
    grouped = join_on_text_key(
        docs,
        _find_components(docs, shingle_words, threshold, region_bytes).drop("root"),
    )
    singleton_values = {"component_id": col("doc_id"), "component_size": lit(1)}
    return grouped.withColumns(
        {
            name: when(col("n_shingles") == 0, value).otherwise(col(name))
            for name, value in singleton_values.items()
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged, breaking ties by smallest text."""
    temp_column = unique_column_name(docs, "component")
    component = col(temp_column)
    duplicates = _find_components(docs, shingle_words, threshold, region_bytes).filter(
        "n_shingles > 0 and component_size > 1"
    )
    with_components = join_on_text_key(
        docs,
        duplicates.select(TEXT_KEY, struct("root", "component_id").alias(temp_column)),
    )
    is_singleton = component.isNull()
    has_min_id = col("doc_id").eqNullSafe(component["component_id"])
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return with_components.filter(is_singleton | has_min_id).drop(temp_column)
    candidates_by_root = with_components.filter(~is_singleton & has_min_id).groupBy(
        component["root"]
    )
    representatives = candidates_by_root.agg(
        min_by(struct("*"), "text").alias("row")
    ).select("row.*")
    return with_components.filter(is_singleton).union(representatives).drop(temp_column)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``left_id`` and ``right_id`` (each text's smallest id).

    Output is quadratic in the size of a near-duplicate group. :func:`group_near_duplicates` avoids listing all pairs.
    """
    texts, edges = _similarity_join(
        docs, shingle_words, threshold, region_bytes, spanning=False
    )
    pairs = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            texts.select("node", "first_id").toDF(side, f"{side}_id"), side
        )
    ids = sort_array(array("left_id", "right_id"))
    return pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"))


def _compute_degrees(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``n_links`` per text key: the text's other copies plus all copies of its neighbors."""
    symmetric_edges = edges.selectExpr(
        "stack(2, left, right, right, left) as (node, other)"
    ).distinct()
    weighted_edges = lookup(
        symmetric_edges,
        texts.select(col("node").alias("other"), "copies"),
        "other",
        "inner",
    )
    neighbor_counts = weighted_edges.groupBy("node").agg(
        F.sum("copies").alias("partners")
    )
    n_links = when(
        col("n_shingles") > 0, col("copies") - 1 + coalesce_zero("partners")
    ).otherwise(0)
    return texts.join(neighbor_counts, "node", "left").select(
        TEXT_KEY, n_links.alias("n_links")
    )


def count_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Add or overwrite ``n_links``, the number of other rows that each row is linked to.

    Identical texts and duplicate rows are counted without generating pairs; links between distinct texts cost
    the same as in :func:`find_similar_pairs`. Texts that are null or have no words get 0. Ids are ignored.
    """
    degrees = stage_result(
        docs.sparkSession,
        lambda: _compute_degrees(
            *_similarity_join(
                docs, shingle_words, threshold, region_bytes, spanning=False
            )
        ),
    )
    return join_on_text_key(docs, degrees)
