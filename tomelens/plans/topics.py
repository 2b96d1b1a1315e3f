"""Queries for topic classification, clustering and semantic similarity of titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tomelens.defaults import ALL_ACCESS, DUMP_PROJECT
from tomelens.jobs import labeling, topic_dumps
from tomelens.learning import classifier, similarity, topics
from tomelens.operators.categories import category_sets
from tomelens.operators.pages import distinct_titles, filter_nonempty_titles
from tomelens.operators.trends import get_latest_lists
from tomelens.plans.inputs import title_folder, word_encoder, zero_shot_model
from tomelens.plans.sql_fragments import (
    PARSED_RESPONSES,
    ENTRIES,
    PAGES,
    REPORTS,
    topic_scores_sql,
)
from tomelens.sources.tables import read_table, table_reader
from tomelens.storage import Output, new_scratch_path


def categorize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each non-empty line of the title file with its top topic and score, and return the CSV rows."""
    model = zero_shot_model(spark, data_dir)
    return labeling.categorize_file(
        spark, title_folder(spark, data_dir), new_scratch_path(spark, "labeled"), model
    )


CATEGORIZE_TITLES_SQL = f"""with {topic_scores_sql("title_lines")}
select title, category from title_lines join topics using (title) where title <> ''"""


def export_topic_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored pages as one XML dump per topic and read them back."""
    export_dir = new_scratch_path(spark, "export")
    topic_dumps.export_by_topic(
        read_table(spark, data_dir, "dump_pages"),
        zero_shot_model(spark, data_dir),
        export_dir,
    )
    revision_exprs = (
        "revision.id as rev_id",
        "revision.timestamp",
        "revision.contributor.username",
        "revision.text",
    )
    return topic_dumps.read_export(spark, export_dir).selectExpr(
        "topic", "id", "title", *revision_exprs
    )


def _sanitize_xml_sql(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', chr(65533), 'g')"


EXPORT_TOPIC_DUMPS_SQL = f"""with {PAGES}, {topic_scores_sql("dump_pages")}
select coalesce(topic, 'uncategorized') as topic, id, {_sanitize_xml_sql("title")} as title, revision.id as rev_id,
    {_sanitize_xml_sql("revision.timestamp")} as "timestamp", {_sanitize_xml_sql("revision.contributor.username")} as username,
    {_sanitize_xml_sql("revision.text")} as text
from stored_pages left join topics using (title)"""


def topic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three topics and scores per title to show the prediction margin."""
    return topics.rank_topics(
        read_table(spark, data_dir, "title_lines"), zero_shot_model(spark, data_dir)
    )


TOPIC_RANKING_SQL = (
    f"with {topic_scores_sql('title_lines')} select * from scores where rank <= 3"
)


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the topic distribution and label confidence of the labeled CSV."""
    return topics.summarize_topics(categorize_titles(spark, data_dir))


TOPIC_SUMMARY_SQL = f"""with {topic_scores_sql("title_lines")}
select topic, count(*) as line_count, count(distinct title) as titles, avg(written_score::double) as mean_score,
    sum((written_score::double < 0.5)::int)::bigint as unsure_lines
from title_lines join topics using (title) where title <> '' group by topic"""


def topic_monthly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of monthly views."""
    load_table = table_reader(spark, data_dir)
    return topics.monthly_views_by_topic(
        load_table("dump_pages"),
        load_table("view_log"),
        DUMP_PROJECT,
        zero_shot_model(spark, data_dir),
    )


TOPIC_MONTHLY_VIEWS_SQL = f"""with {topic_scores_sql("dump_pages")}, {REPORTS}
select month, topic, count(distinct title) as titles, sum(views)::bigint as views,
    sum(views) / nullif(sum(sum(views)) over (partition by month), 0) as view_share
from reports join topics using (title) where project = 'simple' group by month, topic"""


def trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title count, best rank and views by topic for each project's daily top list."""
    top_lists_df = get_latest_lists(
        read_table(spark, data_dir, "top_responses").filter(col("access") == ALL_ACCESS)
    )
    return topics.summarize_top_lists(
        top_lists_df, zero_shot_model(spark, data_dir)
    ).drop("access")


TRENDING_TOPICS_SQL = f"""with {ENTRIES}, {topic_scores_sql("first_titles")}
select project, list_date, topic, count(*) as titles, min(rank) as best_rank, coalesce(sum(views), 0)::bigint as views,
    coalesce(sum(views), 0) / nullif(sum(sum(views)) over (partition by project, list_date), 0) as view_share
from first_titles join topics using (title) where access = 'all-access' group by project, list_date, topic"""


def category_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to the most common topic among its titles."""
    categories_df = category_sets(read_table(spark, data_dir, "api_responses"))
    return topics.dominant_topic_per_category(
        categories_df, zero_shot_model(spark, data_dir)
    )


CATEGORY_TOPICS_SQL = f"""with {PARSED_RESPONSES}, {topic_scores_sql("memberships")}
select category, topic, (sum(count(*)) over (partition by category))::bigint as scored_titles,
    count(*) / scored_titles as topic_share
from memberships join (select title, topic from topics) using (title)
where topic <> 'uncategorized' group by category, topic
qualify row_number() over (partition by category order by count(*) desc, topic) = 1"""


def topic_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the zero-shot predictions against the manual labels."""
    return topics.evaluate(
        read_table(spark, data_dir, "labeled_titles"), zero_shot_model(spark, data_dir)
    )


TOPIC_LABEL_EVALUATION_SQL = f"""with {topic_scores_sql("labeled_titles")}, judged as (
    select label, topic as guess, unnest(list_distinct([label, topic])) as name
    from labeled_titles join topics using (title) where label is not null
)
select name as topic, count(*) filter (label = name) as labeled, count(*) filter (guess = name) as predicted,
    count(*) filter (label = guess) as correct,
    correct / nullif(predicted, 0) as topic_precision, correct / nullif(labeled, 0) as topic_recall
from judged group by name"""


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier, excluding the holdout set, and predict a label and confidence for every title."""
    load_table = table_reader(spark, data_dir)
    model, _ = labeling.train_classifier(
        load_table("labeled_titles"),
        word_encoder(spark, data_dir),
        Output.scratch(spark),
    )
    titles_df = (
        load_table("title_lines")
        .select("title")
        .union(load_table("labeled_titles").select("title"))
    )
    return classifier.predict(distinct_titles(filter_nonempty_titles(titles_df)), model)


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into 26 clusters by semantic similarity (unsupervised)."""
    return similarity.title_clusters(
        read_table(spark, data_dir, "title_lines"), word_encoder(spark, data_dir)
    )


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five semantically similar titles for each dump title using approximate nearest neighbor search."""
    return similarity.related_titles(
        read_table(spark, data_dir, "dump_pages"), word_encoder(spark, data_dir)
    )


def embedding_centroid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify precomputed embeddings by their nearest label centroid."""
    return similarity.centroid_labels(read_table(spark, data_dir, "embeddings"))


EMBEDDING_CENTROID_LABELS_SQL = """
with usable as (
    select vec_id, label, unnest(embedding)::double as value, generate_subscripts(embedding, 1) as dimension
    from embeddings
    where len(embedding) = 64 and len(list_filter(embedding, lambda x: isfinite(x))) = 64
        and len(list_filter(embedding, lambda x: x <> 0)) > 0
), centroids as (
    select label as best_label, dimension, avg(value) as mean from usable where label is not null group by all
), best as (
    select vec_id, best_label, sum(value * mean) / sqrt(sum(value * value) * sum(mean * mean)) as score
    from usable join centroids using (dimension) group by vec_id, best_label having sum(mean * mean) > 0
    qualify row_number() over (partition by vec_id order by round(score, 9) desc, best_label) = 1
)
select vec_id, best_label, score, coalesce(printf('%d (%.2f)', best_label, score), 'uncategorized') as category
from embeddings left join best using (vec_id)"""
