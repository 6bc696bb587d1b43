"""Fact tables and rankings. A ``bridge`` holds distinct pairs of ``pmid`` and ``author_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_number, quarter_number
from tablewright.functions.numbers import parse_year, whole_quotient
from tablewright.functions.text import blank_if_null
from tablewright.operators.comembership import count_new_peers, count_peers, find_peers
from tablewright.operators.joins import lookup
from tablewright.operators.ranking import top_k_per_group, top_k_rows
from tablewright.plans.publications.network import as_links
from tablewright.plans.publications.schema import JOURNAL_KEY, TOP_JOURNAL

# HLL sketches use 2 ** 13 registers, for a standard error of about 1.2%. Small sets are near exact.
SKETCH_PRECISION = 13


def display_name(double_apostrophes: bool = True) -> Column:
    """Format a name as ``Last, Fore Initials``. The warehouse doubles last-name apostrophes."""
    last_name = blank_if_null("last_name")
    if double_apostrophes:
        last_name = F.replace(last_name, F.lit("'"), F.lit("''"))
    return F.concat(last_name, F.lit(", "), "fore_name", F.lit(" "), "initials")


def _count_articles(df: DataFrame, *group_cols) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count("*").alias("num_articles"))


def author_facts(
    authors: DataFrame, bridge: DataFrame, double_apostrophes: bool = True
) -> DataFrame:
    """Return each published author's name, article count and exact distinct co-author count."""
    coauthor_counts = count_peers(find_peers(as_links(bridge))).toDF(
        "author_id", "num_coauthors"
    )
    return (
        authors.select(
            "author_id", display_name(double_apostrophes).alias("author_name")
        )
        .join(_count_articles(bridge, "author_id"), "author_id")
        .join(coauthor_counts, "author_id", "left")
        .fillna(0, ["num_coauthors"])
    )


def approximate_coauthors(bridge: DataFrame) -> DataFrame:
    """Count articles and estimate co-authors per author, using one HLL sketch per article."""
    sketch = F.hll_sketch_agg("author_id", SKETCH_PRECISION).alias("sketch")
    coauthor_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1
    return (
        lookup(bridge, bridge.groupBy("pmid").agg(sketch), ["pmid"])
        .groupBy("author_id")
        .agg(
            F.count("*").alias("num_articles"),
            F.greatest(coauthor_estimate, F.lit(0)).alias("approx_coauthors"),
        )
    )


def author_yearly_facts(bridge: DataFrame) -> DataFrame:
    """Count articles, cumulative articles, co-authors and new co-authors per author and year.

    ``bridge`` must include each article's ``year``. Rows without a four-digit year are dropped.
    """
    dated_bridge = bridge.withColumn("year", parse_year(F.col("year"))).dropna(
        subset=["year"]
    )
    peers = find_peers(as_links(dated_bridge), ["year"]).materialized()
    keys = ["author_id", "year"]
    running_total = F.sum("num_articles").over(
        Window.partitionBy("author_id").orderBy("year")
    )
    return (
        _count_articles(dated_bridge, *keys)
        .join(count_peers(peers, ["year"]).toDF(*keys, "num_coauthors"), keys, "left")
        .join(count_new_peers(peers, "year").toDF(*keys, "new_coauthors"), keys, "left")
        .fillna(0, ["num_coauthors", "new_coauthors"])
        .withColumn("articles_to_date", running_total)
    )


def issue_counts(journals: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``num_articles`` to each journal issue, dropping issues without articles."""
    return journals.join(_count_articles(articles, "journal_id"), "journal_id")


def yearly_counts(counts: DataFrame) -> DataFrame:
    """Sum ``num_articles`` by journal and year."""
    return counts.groupBy(*JOURNAL_KEY, "year").agg(
        F.sum("num_articles").alias("num_articles")
    )


def journal_facts(counts: DataFrame) -> DataFrame:
    """Compute each journal's article total, year count and yearly, quarterly and monthly averages.

    ``counts`` holds ``num_articles`` at yearly grain or finer. All averages use integer division.
    The quarterly and monthly averages divide the overall total by 4 and 12, regardless of the
    number of years.
    """
    total_articles = F.sum("num_articles")
    num_years = F.count("year")
    return (
        yearly_counts(counts)
        .groupBy("issn", F.col("journal_title").alias("journal_name"))
        .agg(
            total_articles.alias("numsum"),
            num_years.alias("yearnum"),
            whole_quotient(total_articles, num_years).alias("avg_articles_per_year"),
            whole_quotient(total_articles, 4).alias("avg_articles_per_quarter"),
            whole_quotient(total_articles, 12).alias("avg_articles_per_month"),
        )
    )


def journal_periods(articles: DataFrame) -> DataFrame:
    """Count each journal's articles by month, quarter, year and overall, labelled by ``level``."""
    monthly_counts = _count_articles(
        articles, *JOURNAL_KEY, "year", "month"
    ).withColumns(
        {
            "quarter": quarter_number(F.col("month")),
            "month": month_number(F.col("month")),
        }
    )
    grain = [*JOURNAL_KEY, "year", "quarter", "month"]
    grouping_sets = [grain[:depth] for depth in range(len(JOURNAL_KEY), len(grain) + 1)]
    level = F.get(
        F.lit(["month", "quarter", "year", "journal"]), F.bit_count(F.grouping_id())
    )
    return monthly_counts.groupingSets(grouping_sets, *grain).agg(
        level.alias("level"), F.sum("num_articles").alias("num_articles")
    )


def journal_author_sketches(articles: DataFrame) -> DataFrame:
    """Compute ``num_articles`` and a mergeable HLL ``author_sketch`` per journal and year.

    Sketches are built from names rather than ids, so they can also be merged across loads.
    """
    exploded_authors = F.posexplode_outer("authors").alias("at", "author")
    return (
        articles.select(*JOURNAL_KEY, "year", exploded_authors)
        .groupBy(*JOURNAL_KEY, "year")
        .agg(
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("num_articles"),
            F.hll_sketch_agg(F.to_json("author"), SKETCH_PRECISION).alias(
                "author_sketch"
            ),
        )
    )


def estimate_journal_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per journal and year, and per journal across all years."""
    grain = [*JOURNAL_KEY, "year"]
    return (
        sketches.groupingSets([grain, list(JOURNAL_KEY)], *grain)
        .agg(
            F.when(F.grouping("year") == 1, "journal").otherwise("year").alias("level"),
            F.sum("num_articles").alias("num_articles"),
            F.hll_sketch_estimate(F.hll_union_agg("author_sketch")).alias(
                "approx_authors"
            ),
        )
        .select("level", *grain, "num_articles", "approx_authors")
    )


def top_authors(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` authors by article count, breaking ties by lowest id."""
    article_counts = facts.select("author_id", "author_name", "num_articles")
    return top_k_rows(article_counts, [F.desc("num_articles"), "author_id"], k)


def top_journal(facts: DataFrame) -> DataFrame:
    """Return the journal with the most articles per year; ties go to the lowest ISSN, then name."""
    ranked = facts.orderBy(
        F.desc_nulls_last("avg_articles_per_year"), "issn", "journal_name"
    )
    return ranked.select(*TOP_JOURNAL.names).limit(1)


def top_authors_per_journal(bridge: DataFrame, k: int = 3) -> DataFrame:
    """Return each journal's top ``k`` authors by articles. ``bridge`` needs the journal key."""
    counts = _count_articles(bridge, *JOURNAL_KEY, "author_id")
    ranked = top_k_per_group(
        counts, JOURNAL_KEY, [F.desc("num_articles"), "author_id"], k
    )
    return ranked.select(*JOURNAL_KEY, "place", "author_id", "num_articles")
