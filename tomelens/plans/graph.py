"""Queries on the redirects, category tags and links in the stored pages' texts."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.defaults import DUMP_PROJECT, REPORT_PERIOD, TOP_CATEGORY
from tomelens.learning.classifier import training_rows
from tomelens.operators import hierarchy, links, redirects, views
from tomelens.plans.sql_fragments import REPORTS, TARGETS
from tomelens.sources.tables import read_table, table_reader

_REDIRECT_PATHS = rf"""{TARGETS}, redirects as (
    select stored_pages.id, stored_pages.title, owners.id as next_id
    from stored_pages
    left join owners on owners.title = replace(regexp_extract(revision.text, '\[\[([^\]|#]*)', 1), '_', ' ')
    where regexp_matches(revision.text, '(?i)^#REDIRECT *\[\[[^\[\]]*\]\]')
), paths as (
    select id, next_id as final_id, 1 as hops from redirects
    where next_id is null or next_id not in (select id from redirects)
    union all
    select redirects.id, final_id, hops + 1 from paths join redirects on next_id = paths.id
)"""

_LINKS = f"""{TARGETS}, links as (
    select targets.id as source, owners.id as target from targets join owners on owners.title = target
    where not starts_with(target, 'Category:') and targets.id <> owners.id
)"""


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final page, or mark it as broken or circular."""
    return redirects.resolve_redirects(read_table(spark, data_dir, "dump_pages"))


REDIRECT_RESOLUTION_SQL = f"""with recursive {_REDIRECT_PATHS}
select id, title,
    case when paths.hops is null then 'loop' when final_id is null then 'broken' else 'resolved' end as outcome,
    final_id, if(final_id is null, null, paths.hops) as hops
from redirects left join paths using (id)"""


def redirect_folded_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-redirect page's direct views and the views of the redirects that resolve to it."""
    load_table = table_reader(spark, data_dir)
    return redirects.aggregate_redirect_views(
        load_table("dump_pages"), load_table("view_log"), DUMP_PROJECT, REPORT_PERIOD
    )


REDIRECT_FOLDED_VIEWS_SQL = f"""with recursive {_REDIRECT_PATHS}, {REPORTS}, page_views as (
    select id, views from owners join december using (title)
), folded as (
    select final_id as id, count(*) as sources, sum(views)::bigint as source_views
    from paths left join page_views using (id) group by final_id
)
select id, coalesce(views, 0) as own_views, coalesce(sources, 0) as redirects,
    coalesce(source_views, 0) as redirect_views
from stored_pages anti join redirects using (id) left join page_views using (id) left join folded using (id)"""


def category_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's depth below the root category, or null if it is unreachable."""
    return hierarchy.compute_depths(
        read_table(spark, data_dir, "dump_pages"), TOP_CATEGORY
    )


CATEGORY_DEPTH_SQL = f"""with recursive {TARGETS}, parents as (
    select targets.id, stored_pages.id as parent_id from targets join stored_pages on stored_pages.title = target
    where starts_with(target, 'Category:')
), placed (id, depth, parent_id) using key (id) as (
    select id, 0, null::bigint from stored_pages where title = 'Category:Everything'
    union all
    select parents.id, min(depth) + 1, min(parents.parent_id) from placed join parents on parents.parent_id = placed.id
    where parents.id not in (select id from recurring.placed) group by parents.id
)
select id, title, depth, parent_id from stored_pages left join placed using (id)"""


def category_tree_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pages and views over each category and all its subcategories, counting each page once."""
    load_table = table_reader(spark, data_dir)
    return hierarchy.aggregate_tree_views(
        load_table("dump_pages"), load_table("view_log"), DUMP_PROJECT, REPORT_PERIOD
    )


CATEGORY_TREE_VIEWS_SQL = f"""with recursive {TARGETS}, {REPORTS}, tags as (
    select target as category, id, title from targets where starts_with(target, 'Category:')
), contained as (
    from tags
    union
    select tags.category, contained.id, contained.title from contained join tags on tags.title = contained.category
)
select category, direct_pages, count(*) as pages, coalesce(sum(views), 0)::bigint as views
from contained left join december using (title)
join (select category, count(*) as direct_pages from tags group by category) using (category)
group by all"""


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's link counts and PageRank (20 iterations), an importance measure that complements views."""
    return links.pagerank(read_table(spark, data_dir, "dump_pages"))


LINK_PAGERANK_SQL = f"""with recursive {_LINKS}, nodes as (
    select id, (select count(*) from links where target = id) as in_links,
        (select count(*) from links where source = id) as out_links, count(*) over () as size
    from stored_pages
), ranks as (
    select *, 1 / size as score, 0 as step from nodes
    union all
    select id, in_links, out_links, size,
        0.15 / size + 0.85 * (coalesce(inflow, 0) + sum(if(out_links = 0, score, 0)) over () / size), step + 1
    from ranks left join (
        select target as id, sum(score / out_links) as inflow from ranks join links on source = id group by target
    ) using (id)
    where step < 20
)
select id, in_links, out_links, score from ranks where step = 20"""


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the link graph's weakly (``island_id``) and strongly (``group_id``) connected components."""
    return links.find_link_components(read_table(spark, data_dir, "dump_pages"))


LINK_COMPONENTS_SQL = f"""with recursive {_LINKS}, steps as (
    select source, target, true as forward from links union select target, source, false from links
), paths as (
    select id, id as source, true as directed from stored_pages
    union select id, target, directed and forward from paths join steps using (source)
), mutual as (
    select id, source from paths where directed intersect select source, id from paths where directed
)
select * from (select id, min(source) as island_id, count(distinct source) as island_pages from paths group by id)
join (select id, min(source) as group_id, count(*) as group_pages from mutual group by id) using (id)"""


def topic_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate manually assigned topic labels along links, recording the hop count from the seed pages."""
    load_table = table_reader(spark, data_dir)
    propagated_labels = links.propagate_topics(
        load_table("dump_pages"), training_rows(load_table("labeled_titles"))
    )
    return propagated_labels.withColumnRenamed("wave", "round_no")


TOPIC_SPREADING_SQL = f"""with recursive {_LINKS}, neighbors as (
    select source, target from links union select target, source from links
), seeds as (
    select title, label from labeled_titles where not held_out and label is not null group by title, label
    qualify row_number() over (partition by title order by count(*) desc, label) = 1
), labeled (id, label, round_no) using key (id) as (
    select id, label, 0 from stored_pages join seeds using (title)
    union all
    select target, label, round_no + 1 from labeled join neighbors on source = id
    where target not in (select id from recurring.labeled) group by target, label, round_no
    qualify row_number() over (partition by target order by count(*) desc, label) = 1
)
select id, label, round_no from stored_pages left join labeled using (id)"""


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for new pages: link targets that don't exist, with the views logged for their titles."""
    load_table = table_reader(spark, data_dir)
    return views.with_views(
        links.missing_targets(load_table("dump_pages")),
        load_table("view_log"),
        DUMP_PROJECT,
        REPORT_PERIOD,
    )


WANTED_PAGES_SQL = f"""with {TARGETS}, {REPORTS}
select title, linking_pages, coalesce(views, 0) as views
from (
    select target as title, count(*) as linking_pages from targets
    where target <> '' and not starts_with(target, 'Category:') group by target)
anti join owners using (title) left join december using (title)"""
