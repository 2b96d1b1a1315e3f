"""Semantic similarity of titles and embeddings: nearest neighbors, clustering and nearest-centroid classification."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    collect_list,
    expr,
    forall,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from tomelens.functions.text import format_scored_label
from tomelens.learning.encoder import WordEncoder
from tomelens.learning.neighbors import (
    approximate_neighbors,
    exact_neighbors,
    hash_vector,
    is_normalizable,
)
from tomelens.operators.pages import distinct_titles, filter_nonempty_titles
from tomelens.operators.relational import lookup, top_per_key
from tomelens.storage import stage, stage_and_count


def _mean_vector(dim: int) -> Column:
    return expr(f"array({', '.join(f'avg(vector[{index}])' for index in range(dim))})")


def related_titles(pages: DataFrame, encoder: WordEncoder, k: int = 5) -> DataFrame:
    """Find ``k`` similar titles for each title with an in-vocabulary word. The search may miss some nearest neighbors.

    Titles with identical vectors share one query, and only ``k + 1`` of them are kept as
    candidates: their similarities tie, so no result could include more.
    """
    encoded = stage(
        encoder.encode(distinct_titles(pages)).withColumn(
            "query", hash_vector("vector")
        )
    )
    titles = encoded.filter(is_normalizable("vector"))
    candidates = stage(
        top_per_key(titles, ["query"], ["title"], k + 1).withColumnRenamed(
            "title", "item"
        )
    )
    neighbors = (
        approximate_neighbors(candidates.filter("rank = 1"), candidates, k + 1)
        .groupBy("query")
        .agg(
            sort_array(collect_list(struct("similarity", "item")), asc=False).alias(
                "nearest"
            )
        )
    )
    non_self_neighbors = F.slice(
        F.filter("nearest", lambda neighbor: neighbor["item"] != col("title")), 1, k
    )
    return (
        lookup(titles.select("title", "query"), neighbors, "query", "inner")
        .select("title", posexplode(non_self_neighbors).alias("index", "other"))
        .selectExpr(
            "title",
            "index + 1 as rank",
            "other.item as related_title",
            "other.similarity",
        )
    )


def title_clusters(
    lines: DataFrame, encoder: WordEncoder, num_clusters: int = 26, seed: int = 7
) -> DataFrame:
    """Return each distinct title's k-means cluster and distance to its centroid; null if no word is in the vocabulary."""
    has_vector = col("vector").isNotNull()
    titles, num_encoded = stage_and_count(
        encoder.encode(distinct_titles(filter_nonempty_titles(lines))), has_vector
    )
    unclustered = titles.filter(~has_vector).selectExpr(
        "title", "int(null) as cluster_id", "double(null) as distance"
    )
    if not num_encoded:
        return unclustered
    points = titles.filter(has_vector).withColumn("features", array_to_vector("vector"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters, maxIter=12, seed=seed, solver="row", predictionCol="cluster_id"
    ).fit(points)
    clustered = model.transform(points)
    centroids = clustered.groupBy("cluster_id").agg(
        _mean_vector(encoder.width).alias("mean")
    )
    squared_diffs = zip_with(
        "vector", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = clustered.join(
        broadcast(centroids), "cluster_id"
    )  # Safe to broadcast: one row per cluster.
    return with_centroids.select(
        "title", "cluster_id", distance.alias("distance")
    ).union(unclustered)


def centroid_labels(embeddings: DataFrame, dim: int = 64) -> DataFrame:
    """Assign each vector the label of its nearest centroid by cosine similarity.

    Zero vectors and vectors that do not consist of ``dim`` finite values are labeled ``uncategorized``.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = embeddings.filter(
        (array_size("embedding") == dim) & is_finite & is_normalizable("embedding")
    )
    valid = valid.selectExpr("vec_id as query", "embedding as vector", "label as item")
    centroids = (
        valid.dropna(subset="item")
        .groupBy("item")
        .agg(_mean_vector(dim).alias("vector"))
    )
    nearest = exact_neighbors(valid, centroids.filter(is_normalizable("vector")), 1)
    nearest = nearest.selectExpr(
        "query as vec_id", "item as best_label", "similarity as score"
    )
    labeled = embeddings.select("vec_id").join(nearest, "vec_id", "left")
    return labeled.withColumn(
        "category", format_scored_label(col("best_label"), col("score"))
    )
