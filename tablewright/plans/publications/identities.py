"""Entity resolution for author mentions.

Name matching alone is unreliable: one person appears as "Müller, Anna K" and "MULLER, A K", while
many people share "Muller, A K". Mentions are therefore also matched on their context.

1. Normalize names, ignoring case, accents, punctuation and whitespace.
2. Cluster mentions with the same surname and initials into connected components over shared match
   keys. A match key is a co-author, or a journal and time period.
3. Split each cluster into profiles by full forename, so "A K" never merges "Anna K" with "Axel K".
   Mentions with only initials take the cluster's most frequent forename.
4. Merge each small profile into the established profile that matches its name, provided the match
   is unique. This covers authors who occasionally publish outside their usual co-authors and
   journals. Established profiles with the same name but no shared match key remain separate.

Every co-author is used as a match key, regardless of the length of the author list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_year
from tablewright.functions.text import plain_words
from tablewright.operators.graph import connected_components
from tablewright.operators.joins import semi_join, lookup, with_group_totals
from tablewright.operators.ranking import max_by_weight
from tablewright.plans.publications.normalize import author_mentions
from tablewright.plans.publications.schema import AUTHOR_KEY
from tablewright.sources.scratch import materialize

# Mentions at most half this many years apart always share a time bucket.
PERIOD_YEARS = 20

# A profile with at least this many mentions is established: it is treated as a distinct person.
MIN_ESTABLISHED_MENTIONS = 3

NORMALIZED_NAME_COLUMNS = ("surname", "letters", "given")


def _normalize_names(mentions: DataFrame) -> DataFrame:
    """Add normalized ``surname``, ``letters`` (initials) and ``given`` (full first forename)."""
    normalized = mentions.withColumns(
        {
            "surname": F.replace(plain_words("last_name"), F.lit(" ")),
            "letters": F.replace(plain_words("initials"), F.lit(" ")),
            "given": plain_words("fore_name"),
        }
    )
    initials = F.col("letters")
    first_forename = F.substring_index("given", " ", 1)
    is_full_forename = (F.length(first_forename) > 1) & (first_forename != initials)
    derived_initials = F.regexp_replace("given", r"(\S)\S* ?", "$1")
    return normalized.withColumns(
        {
            "letters": F.when(initials != "", initials).otherwise(derived_initials),
            "given": F.when(is_full_forename, first_forename).otherwise(""),
        }
    )


def _venue_match_keys() -> Column:
    """Hash the journal and time bucket, using two sets of buckets offset by half a period."""
    journal = F.coalesce("issn", F.lower("journal_title"))
    year = parse_year(F.col("year"))
    keys = [
        F.xxhash64(journal, F.lit(offset), F.floor((year + offset) / PERIOD_YEARS))
        for offset in (0, PERIOD_YEARS // 2)
    ]
    return F.when(journal.isNotNull() & year.isNotNull(), F.array(*keys)).otherwise(
        F.array()
    )


def _coauthor_match_keys(mentions: DataFrame) -> DataFrame:
    """Return ``pmid``, ``name`` and a match key (``clue``) for mentions that share a co-author.

    Two articles with two names in common form a 4-cycle in the article-name graph. Each cycle is
    found from its highest-degree vertex, so the cost per mention is the smaller of its author list
    length and its name frequency (Chiba and Nishizeki, "Arboricity and subgraph listing
    algorithms", 1985). This avoids pairwise expansion of long author lists and very common names.
    """
    edges = with_group_totals(
        mentions.select("pmid", "name").distinct(), ["name"], uses=F.count("*")
    )
    recurring_names = materialize(
        with_group_totals(edges.filter("uses > 1"), ["pmid"], size=F.count("*"))
    )
    candidate_edges = recurring_names.filter("size > 1").select("pmid", "name")

    high_degree_names = recurring_names.filter("uses >= size").selectExpr(
        "pmid", "name AS busy"
    )
    name_pairs = lookup(candidate_edges, high_degree_names, ["pmid"]).filter(
        "name != busy"
    )
    name_keys = name_pairs.selectExpr(
        "pmid", "stack(2, name, busy, busy, name) AS (name, clue)"
    )

    high_degree_articles = recurring_names.filter("uses < size").selectExpr(
        "name", "pmid AS busy"
    )
    article_pairs = lookup(candidate_edges, high_degree_articles, ["name"]).filter(
        "pmid != busy"
    )
    overlaps = article_pairs.groupBy("pmid", "busy").count().filter("count > 1")
    article_keys = semi_join(article_pairs, overlaps, ["pmid", "busy"]).selectExpr(
        "explode(array(pmid, busy)) AS pmid", "name", "xxhash64(pmid, busy) AS clue"
    )
    return name_keys.unionByName(article_keys)


def _build_match_edges(mentions: DataFrame, articles: DataFrame) -> DataFrame:
    """Build edges from each named mention (``member``) to a ``group`` per name and match key."""
    named_mentions = mentions.filter("surname != ''").select(
        "mention_no", "pmid", F.xxhash64("surname", "letters").alias("name")
    )
    venue_keys = articles.select("pmid", F.explode(_venue_match_keys()).alias("clue"))
    coauthor_keys = lookup(
        named_mentions, _coauthor_match_keys(named_mentions), ["pmid", "name"]
    )
    match_keys = lookup(named_mentions, venue_keys, ["pmid"]).unionByName(coauthor_keys)
    return match_keys.select(F.xxhash64("name", "clue"), "mention_no").toDF(
        "group", "member"
    )


def _with_profile(mentions: DataFrame) -> DataFrame:
    """Add a ``profile`` key that splits each ``component`` by forename."""
    name_counts = (
        mentions.filter("given != ''").groupBy("component", "given").count().dropna()
    )
    top_names = name_counts.groupBy("component").agg(
        max_by_weight("given", "count").alias("usual")
    )
    given = F.coalesce(F.nullif("given", F.lit("")), "usual", F.lit(""))
    profile = F.struct(
        F.coalesce("component", "mention_no").alias("cluster"), given.alias("given")
    )
    joined = lookup(mentions, top_names, ["component"], "left")
    return joined.withColumns({"given": given, "profile": profile}).drop(
        "component", "usual"
    )


def _assign_person_ids(mentions: DataFrame) -> DataFrame:
    """Map each ``profile`` to ``person_id`` and ``person_mentions``, merging small profiles."""
    profiles = materialize(
        mentions.groupBy("profile", *NORMALIZED_NAME_COLUMNS).agg(
            F.min("mention_no").alias("first"), F.count("*").alias("size")
        )
    )
    blank = F.lit("")
    name_key = F.xxhash64(*NORMALIZED_NAME_COLUMNS)
    partial_keys = [
        F.xxhash64("surname", "letters", blank),
        F.xxhash64("surname", blank, blank),
    ]
    is_established = F.col("size") >= MIN_ESTABLISHED_MENTIONS
    merge_targets = (
        profiles.withColumn(
            "name", F.explode(F.array_distinct(F.array(name_key, *partial_keys)))
        )
        .groupBy("name")
        .agg(
            max_by_weight("first", "size").alias("main"),
            F.count_if(is_established).alias("rivals"),
        )
    )
    # Without an established profile, only a name with a full forename is specific enough to merge.
    is_unambiguous = (F.col("rivals") == 1) | (
        (F.col("rivals") == 0) & (F.col("given") != "")
    )
    should_merge = ~is_established & is_unambiguous & (F.col("surname") != "")
    resolved = lookup(
        profiles.withColumn("name", name_key), merge_targets, ["name"]
    ).withColumn(
        "person", F.when(should_merge, F.col("main")).otherwise(F.col("first"))
    )
    return with_group_totals(
        resolved, ["person"], person_id=F.min("first"), person_mentions=F.sum("size")
    ).select("profile", "person_id", "person_mentions")


def resolve_identities(numbered: DataFrame) -> DataFrame:
    """Return every author mention with its ``person_id`` and that person's ``person_mentions``.

    ``person_id`` is the person's first ``mention_no``. Mentions without a name are never merged.
    """
    mentions = materialize(_normalize_names(author_mentions(numbered)))
    clusters = connected_components(materialize(_build_match_edges(mentions, numbered)))
    clustered = mentions.join(
        clusters.toDF("mention_no", "component"), "mention_no", "left"
    )
    profiled = materialize(_with_profile(clustered))
    return lookup(profiled, _assign_person_ids(profiled), ["profile"]).select(
        "mention_no",
        "pmid",
        "list_position",
        *AUTHOR_KEY,
        "person_id",
        "person_mentions",
    )
