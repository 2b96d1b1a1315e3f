"""Topic classification of titles, with summary reports and model evaluation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    min_by,
    posexplode_outer,
    struct,
    try_divide,
)

from tomelens.functions.text import (
    UNCATEGORIZED,
    format_scored_label,
    parse_scored_label,
)
from tomelens.learning.topic_models import TopicModel
from tomelens.operators.pages import distinct_titles, filter_nonempty_titles
from tomelens.operators.relational import lookup
from tomelens.operators.trends import (
    LIST_KEY,
    deduplicate_entries,
    explode_title_entries,
)
from tomelens.operators.views import monthly_title_totals
from tomelens.storage import stage


def best_topic() -> Column:
    return get("topics", 0)


def with_topic(df: DataFrame, model: TopicModel) -> DataFrame:
    """Add the highest-scoring ``topic`` for each row's title, or ``uncategorized``."""
    topic = coalesce(best_topic()["label"], lit(UNCATEGORIZED))
    return model.rank(df, 1).select(*df.columns, topic.alias("topic"))


def categorize(lines: DataFrame, model: TopicModel) -> DataFrame:
    """Return each non-empty title with its ``category``, such as ``music (0.80)`` or ``uncategorized``."""
    category = format_scored_label(best_topic()["label"], best_topic()["score"])
    return model.rank(filter_nonempty_titles(lines).select("title"), 1).select(
        "title", category.alias("category")
    )


def rank_topics(lines: DataFrame, model: TopicModel, k: int = 3) -> DataFrame:
    """Return the top ``k`` topics, with unrounded scores, for each distinct title that can be scored."""
    return (
        model.rank(distinct_titles(lines), k)
        .select("title", posexplode_outer("topics").alias("index", "topic"))
        .filter(col("index").isNotNull())
        .select("title", (col("index") + 1).alias("rank"), "topic.*")
    )


def summarize_topics(
    labeled: DataFrame, confidence_threshold: float = 0.5
) -> DataFrame:
    """Aggregate line counts, distinct titles and confidence statistics per topic, parsing scores from ``category``."""
    topic, score = parse_scored_label(col("category"))
    return (
        labeled.select("title", topic.alias("topic"), score.alias("score"))
        .groupBy("topic")
        .agg(
            count("*").alias("line_count"),
            count_distinct("title").alias("titles"),
            try_divide(F.sum("score").cast("double"), count("score")).alias(
                "mean_score"
            ),
            F.sum((col("score") < confidence_threshold).cast("bigint")).alias(
                "unsure_lines"
            ),
        )
    )


def monthly_views_by_topic(
    pages: DataFrame, view_log: DataFrame, project: str, model: TopicModel
) -> DataFrame:
    """Aggregate the number of viewed titles, total views and view share per month and topic."""
    return (
        monthly_title_totals(view_log, project)
        .join(with_topic(distinct_titles(pages), model), "title")
        .groupBy("month", "topic")
        .agg(count("*").alias("titles"), F.sum("views").alias("views"))
        .withColumn(
            "view_share",
            try_divide("views", F.sum("views").over(Window.partitionBy("month"))),
        )
    )


def summarize_top_lists(top_lists: DataFrame, model: TopicModel) -> DataFrame:
    """Aggregate the title count, best rank, total views and view share per top list and topic."""
    entries = stage(deduplicate_entries(explode_title_entries(top_lists), "title"))
    return (
        lookup(entries, with_topic(distinct_titles(entries), model), "title", "inner")
        .groupBy(*LIST_KEY, "topic")
        .agg(
            count("*").alias("titles"),
            F.min("rank").alias("best_rank"),
            F.sum("views").alias("views"),
        )
        .withColumn(
            "view_share",
            try_divide("views", F.sum("views").over(Window.partitionBy(*LIST_KEY))),
        )
    )


def dominant_topic_per_category(
    category_sets: DataFrame, model: TopicModel
) -> DataFrame:
    """Return each category's most frequent topic and its share of the scored titles, breaking ties by ascending topic."""
    return (
        with_topic(category_sets, model)
        .select(explode("categories").alias("category"), "topic")
        .groupBy("category", "topic")
        .agg(count_if(col("topic") != UNCATEGORIZED).alias("titles"))
        .filter("titles > 0")
        .groupBy("category")
        .agg(
            min_by("topic", struct(-col("titles"), "topic")).alias("topic"),
            F.sum("titles").alias("scored_titles"),
            (F.max("titles") / F.sum("titles")).alias("topic_share"),
        )
    )


def evaluate(ground_truth: DataFrame, model: TopicModel) -> DataFrame:
    """Compute the model's precision and recall per topic over all rows with a ground-truth ``label``."""
    label_counts = ground_truth.dropna(subset="label").groupBy("title", "label").count()
    confusion_matrix = (
        with_topic(label_counts, model)
        .groupBy("label", "topic")
        .agg(F.sum("count").alias("rows"))
    )
    return (
        confusion_matrix.selectExpr(
            "stack(2, label, rows, 0L, 0L, topic, 0L, rows, if(label = topic, rows, 0L))"
            " as (topic, labeled, predicted, correct)"
        )
        .groupBy("topic")
        .agg(*(F.sum(name).alias(name) for name in ("labeled", "predicted", "correct")))
        .withColumn("topic_precision", try_divide("correct", "predicted"))
        .withColumn("topic_recall", try_divide("correct", "labeled"))
    )
