"""DuckDB reference SQL for the publication queries, each named after its query function.

DuckDB has no XML parser, so elements are extracted with regular expressions. This assumes records
have no comments or CDATA sections and are malformed only by truncation or an unescaped ampersand.
"""


def _inner_xml(xml_expr: str, tag: str) -> str:
    return rf"""CASE WHEN regexp_matches({xml_expr}, '<{tag}[\s/>]')
        THEN regexp_extract({xml_expr}, '(?s)<{tag}(?:\s[^>]*)?>(.*?)</{tag}>', 1) END"""


def _decode_entities(xml_expr: str) -> str:
    expr = f"regexp_replace({xml_expr}, '<[^>]*>', '', 'g')"
    expr = rf"""array_to_string(list_transform(string_split({expr}, '&#'), lambda part, place:
        CASE WHEN place = 1 THEN part ELSE
            chr(('0' || split_part(part, ';', 1))::INT) || part[strpos(part, ';') + 1:] END), '')"""
    for entity, character in {
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "apos": "''",
        "amp": "&",
    }.items():
        expr = f"replace({expr}, '&{entity};', '{character}')"
    return expr


def _element_text(xml_expr: str, tag: str) -> str:
    return _decode_entities(_inner_xml(xml_expr, tag))


_MONTHS = "string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' ')"

_FIRST_CHILD = r"""CASE WHEN regexp_matches(author, '^<Author[^>]*>\s*<\w')
    THEN regexp_extract(author, '^<Author[^>]*>\s*<\w[^>/]*>([^<]*)', 1) END"""

_RECORDS_CTES = rf"""
well_formed AS (
    SELECT record_no, received_at, CASE
        WHEN regexp_full_match(record_xml, '(?s)\s*<Article[\s>].*</Article>\s*')
            AND regexp_replace(record_xml, '&(amp|lt|gt|quot|apos|#x?\w+);', '', 'g') NOT LIKE '%&%'
        THEN record_xml END AS x
    FROM article_xml
),
fields AS (
    SELECT record_no, received_at, x,
        CASE WHEN x LIKE '% PMID=%' THEN regexp_extract(x, ' PMID="([^"]*)"', 1) END AS pmid_text,
        regexp_matches(x, '<Journal[\s/>]') AS has_journal,
        {_element_text("x", "ArticleTitle")} AS article_title,
        {_element_text("x", "ISSN")} AS issn,
        {_element_text("x", "Title")} AS journal_title,
        {_element_text("x", "Year")} AS year_text,
        {_element_text("x", "Month")} AS month_text,
        {_element_text("x", "MedlineDate")} AS free_text_date,
        regexp_extract_all(x, '(?s)<Author(?:\s[^>]*)?/>|<Author[\s>].*?</Author>') AS listed
    FROM well_formed
),
records AS (
    SELECT *, try_cast(pmid_text AS BIGINT) AS pmid,
        CASE WHEN x IS NULL THEN 'malformed'
            WHEN NOT has_journal OR article_title IS NULL THEN 'incomplete'
            WHEN NOT regexp_full_match(coalesce(pmid_text, ''), ' *[+-]?\d{{1,18}} *')
                THEN 'bad_pmid'
        END AS reason,
        coalesce(free_text_date[1:4], year_text) AS year,
        coalesce(free_text_date[6:8], if(year_text IS NULL, NULL, coalesce(month_text, ' ')))
            AS month,
        coalesce(free_text_date[1:8], year || ' ' || month) AS pub_date,
        list_position({_MONTHS}, month)::BIGINT AS month_no,
        if(coalesce(free_text_date, month_text) IS NULL, month, ((month_no + 2) // 3)::VARCHAR)
            AS quarter,
        received_at >= '2024-10-01' AS is_late
    FROM fields
),
entries AS (
    SELECT record_no, list_position, {_decode_entities(_FIRST_CHILD)} AS last_name,
        coalesce({_element_text("author", "ForeName")}, ' ') AS fore_name,
        coalesce({_element_text("author", "Initials")}, ' ') AS initials,
        to_json([last_name, fore_name, initials])::VARCHAR AS person
    FROM (SELECT record_no, unnest(listed) AS author, generate_subscripts(listed, 1) list_position
        FROM fields)
),
articles AS (
    SELECT *, row_number() OVER (ORDER BY record_no) AS article_no FROM records
    WHERE record_no IN (SELECT min(record_no) FROM records WHERE reason IS NULL GROUP BY pmid)
),
issues AS (
    SELECT *, min(article_no) OVER (PARTITION BY issn, journal_title, pub_date) AS journal_id
    FROM articles
),
mentions AS (
    SELECT *, min(mention_no) OVER (PARTITION BY person) AS author_id
    FROM (SELECT row_number() OVER (ORDER BY record_no, list_position) AS mention_no, pmid, e.*
        FROM entries e JOIN articles USING (record_no))
),
authors AS (
    SELECT author_id, last_name, fore_name, initials,
        concat(replace(last_name, chr(39), repeat(chr(39), 2)), ', ', fore_name, ' ', initials)
            AS author_name
    FROM mentions WHERE author_id = mention_no
),
bridge AS (SELECT DISTINCT pmid, author_id FROM mentions),
pairs AS (
    SELECT pmid, a.author_id, b.author_id AS peer_id FROM bridge a JOIN bridge b USING (pmid)
)"""

_INCREMENTAL_LOAD_CTES = f"""{_RECORDS_CTES},
stored AS (
    SELECT * FROM records WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY is_late, record_no) = 1
),
credits AS (
    SELECT pmid, is_late, e.*,
        row_number() OVER (PARTITION BY is_late ORDER BY record_no, list_position) AS mention_no
    FROM entries e JOIN stored USING (record_no)
)"""

XML_SCAN = f"""WITH {_RECORDS_CTES}
SELECT record_no,
    coalesce(reason, if(record_no IN (SELECT record_no FROM articles), 'loaded', 'repeated_pmid'))
        AS status,
    if(reason IS NULL, pmid, NULL) AS pmid,
    if(reason IS NULL, article_title, NULL) AS article_title,
    if(reason IS NULL, len(listed), NULL) AS num_authors
FROM records"""

_PRINT_ISSN = """regexp_extract(x, '(?s)<ISSN[^>]* IssnType="Print".*')"""

EXTRACT_XML_PATHS = f"""WITH {_RECORDS_CTES}
SELECT f.record_no, x IS NOT NULL AS well_formed, pmid_text AS pmid, article_title,
    regexp_extract_all(x, '<ISSN[^>]* IssnType="([^"]*)"', 1)[1] AS issn_type,
    {_element_text(_PRINT_ISSN, "ISSN")} AS print_issn, {_element_text("x", "Volume")} AS volume,
    {_element_text("x", "Affiliation")} AS affiliation, last_name AS second_author
FROM fields f LEFT JOIN entries e ON e.record_no = f.record_no AND list_position = 2"""

NORMALIZE_ARTICLES = f"""WITH {_RECORDS_CTES}
SELECT pmid, author_id, article_title, journal_id, issn, journal_title, pub_date,
    last_name, fore_name, initials
FROM issues LEFT JOIN bridge USING (pmid) LEFT JOIN authors USING (author_id)"""

EXTRACT_JOURNAL = f"""WITH {_RECORDS_CTES}
SELECT pmid, issn, journal_title, pub_date, year, month, quarter FROM articles"""

EXTRACT_AUTHORS = f"""WITH {_RECORDS_CTES}
SELECT mention_no, pmid, list_position, last_name, fore_name, initials FROM mentions"""

JOURNAL_DIMENSION = f"""WITH {_RECORDS_CTES}
SELECT journal_id, issn, journal_title, pub_date, year, month, quarter
FROM issues WHERE journal_id = article_no"""

AUTHOR_DIMENSION = f"WITH {_RECORDS_CTES} SELECT * EXCLUDE (author_name) FROM authors"

AUTHOR_FACTS = f"""WITH {_RECORDS_CTES}
SELECT author_id, author_name, count(*) FILTER (peer_id = author_id) AS num_articles,
    count(DISTINCT peer_id) FILTER (peer_id <> author_id) AS num_coauthors
FROM authors JOIN pairs USING (author_id) GROUP BY ALL"""

JOURNAL_FACTS = f"""WITH {_RECORDS_CTES}
SELECT issn, journal_title AS journal_name, count(*) AS numsum, count(DISTINCT year) AS yearnum,
    numsum // nullif(yearnum, 0) AS avg_articles_per_year,
    numsum // 4 AS avg_articles_per_quarter, numsum // 12 AS avg_articles_per_month
FROM articles GROUP BY issn, journal_title"""

DATABASE_TRANSFER = JOURNAL_FACTS

TOP_AUTHORS = f"""
SELECT row_number() OVER (ORDER BY num_articles DESC, author_id) AS place,
    author_id, author_name, num_articles
FROM ({AUTHOR_FACTS}) QUALIFY place <= 10"""

TOP_JOURNAL = f"""
SELECT issn, journal_name, avg_articles_per_year FROM ({JOURNAL_FACTS})
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 1"""

WAREHOUSE_DATABASE_RUN = f"""
SELECT 'author' AS kind, author_id, NULL::VARCHAR AS issn, f.author_name AS name, f.num_articles,
    num_coauthors, NULL::BIGINT AS avg_articles_per_year, place
FROM ({AUTHOR_FACTS}) f LEFT JOIN ({TOP_AUTHORS}) USING (author_id)
UNION ALL
SELECT 'journal', NULL, f.issn, f.journal_name, numsum, NULL, f.avg_articles_per_year, place
FROM ({JOURNAL_FACTS}) f LEFT JOIN (SELECT *, 1 AS place FROM ({TOP_JOURNAL})) t
ON f.issn IS NOT DISTINCT FROM t.issn AND f.journal_name IS NOT DISTINCT FROM t.journal_name"""

PUBLISH_KEYED_FACTS = f"""
SELECT 'author' AS kind, author_id, NULL::VARCHAR AS issn, author_name AS name, num_articles,
    num_coauthors, if(length(author_name) > 255, 'too_long', 'published') AS outcome
FROM ({AUTHOR_FACTS})
UNION ALL
SELECT 'journal', NULL, issn, journal_name, numsum, NULL, coalesce(fault, if(1 = row_number() OVER (
    PARTITION BY fault, rtrim(lower(issn), ' '), rtrim(lower(journal_name), ' ')
    ORDER BY numsum DESC, issn, journal_name), 'published', 'repeated_key'))
FROM (
    SELECT *, CASE WHEN issn || journal_name IS NULL THEN 'null_key'
        WHEN greatest(length(issn), length(journal_name)) > 255 THEN 'too_long' END AS fault
    FROM ({JOURNAL_FACTS})
)"""

WAREHOUSE_REVISION_RUN = f"""WITH {_RECORDS_CTES},
winners AS (
    SELECT * FROM records, (VALUES (false), (true)) stages(merged)
    WHERE reason IS NULL AND (merged OR NOT is_late)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY merged, pmid ORDER BY received_at DESC, record_no DESC)
),
credits AS (SELECT merged, pmid, e.* FROM entries e JOIN winners USING (record_no)),
counted AS (
    SELECT merged, 'author' AS kind, a.last_name, a.fore_name, a.initials,
        NULL::VARCHAR AS issn, NULL::VARCHAR AS journal_name,
        [count(DISTINCT pmid), count(DISTINCT b.person) - 1, NULL] AS counts
    FROM credits a JOIN credits b USING (merged, pmid) GROUP BY ALL
    UNION ALL
    SELECT merged, 'journal', NULL, NULL, NULL, issn, journal_title,
        [count(*), NULL, count(DISTINCT year)]
    FROM winners GROUP BY ALL
)
SELECT * EXCLUDE (was, now), now[1] AS num_articles, now[2] AS num_coauthors, now[3] AS yearnum,
    CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted'
        WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'unchanged' END AS action
FROM (
    SELECT * EXCLUDE (merged, counts), any_value(counts) FILTER (NOT merged) AS was,
        any_value(counts) FILTER (merged) AS now
    FROM counted GROUP BY ALL
)"""

PUBLICATION_WAREHOUSE_RUN = f"""WITH {_RECORDS_CTES},
titles AS (SELECT DISTINCT issn, journal_title FROM articles)
SELECT 'articles' AS table_name, count(*) AS row_count FROM articles
UNION ALL SELECT 'rejected_records', count(*) FROM records ANTI JOIN articles USING (record_no)
UNION ALL SELECT 'journals', count(DISTINCT journal_id) FROM issues
UNION ALL SELECT 'authors', count(*) FROM authors
UNION ALL SELECT 'article_author', count(*) FROM bridge
UNION ALL SELECT 'author_facts', count(*) FROM authors
UNION ALL SELECT 'journal_facts', count(*) FROM titles
UNION ALL SELECT 'top_authors', least(count(*), 10) FROM authors
UNION ALL SELECT 'top_journal', least(count(*), 1) FROM titles"""

APPEND_ARTICLES = f"""WITH {_INCREMENTAL_LOAD_CTES}
SELECT last_name, fore_name, initials, min(mention_no) FILTER (NOT is_late) AS old_author_id,
    coalesce(old_author_id, coalesce(max(old_author_id) OVER (), 0) + min(mention_no)) AS author_id,
    count(DISTINCT pmid) AS num_articles
FROM credits GROUP BY last_name, fore_name, initials"""

REFRESH_AUTHOR_FACTS = f"""WITH {_INCREMENTAL_LOAD_CTES}
SELECT a.last_name, a.fore_name, a.initials, count(DISTINCT pmid) AS num_articles,
    count(DISTINCT b.person) FILTER (a.person <> b.person) AS num_coauthors,
    CASE WHEN bool_and(a.is_late) THEN 'inserted' WHEN bool_or(a.is_late) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM credits a JOIN credits b USING (pmid) GROUP BY 1, 2, 3"""

UPSERT_REVISED_ARTICLES = f"""WITH {_RECORDS_CTES}
SELECT pmid, record_no, article_title, issn, journal_title,
    (SELECT count(DISTINCT person) FROM entries e WHERE e.record_no = r.record_no) AS num_authors,
    CASE WHEN NOT is_late THEN 'kept'
        WHEN bool_and(is_late) OVER (PARTITION BY pmid) THEN 'inserted'
        ELSE 'replaced' END AS action
FROM records r WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY received_at DESC, record_no DESC) = 1"""

COAUTHOR_PAIRS = f"""WITH {_RECORDS_CTES}
SELECT author_id, peer_id, count(*) AS shared_articles FROM pairs GROUP BY ALL"""

JOURNAL_PERIOD_ROLLUP = f"""WITH {_RECORDS_CTES}
SELECT CASE grouping(year, q, month_no) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
        WHEN 3 THEN 'year' ELSE 'journal' END AS level,
    issn, journal_title, year, q AS quarter, month_no AS month, count(*) AS num_articles
FROM (SELECT *, (month_no + 2) // 3 AS q FROM articles)
GROUP BY issn, journal_title, ROLLUP (year, q, month_no)"""

TOP_AUTHORS_PER_JOURNAL = f"""WITH {_RECORDS_CTES}
SELECT issn, journal_title,
    row_number() OVER (PARTITION BY issn, journal_title ORDER BY count(*) DESC, author_id) AS place,
    author_id, count(*) AS num_articles
FROM articles JOIN bridge USING (pmid) GROUP BY issn, journal_title, author_id QUALIFY place <= 3"""

AUTHOR_YEARLY_FACTS = f"""WITH {_RECORDS_CTES},
met AS (
    SELECT author_id, peer_id, year::BIGINT AS year,
        year = min(year) OVER (PARTITION BY author_id, peer_id) AS is_first
    FROM pairs JOIN articles USING (pmid) WHERE regexp_full_match(year, '[0-9]{{4}}')
)
SELECT author_id, year, count(*) FILTER (peer_id = author_id) AS num_articles,
    (sum(num_articles) OVER (PARTITION BY author_id ORDER BY year))::BIGINT AS articles_to_date,
    count(DISTINCT peer_id) FILTER (peer_id <> author_id) AS num_coauthors,
    count(DISTINCT peer_id) FILTER (peer_id <> author_id AND is_first) AS new_coauthors
FROM met GROUP BY author_id, year"""

COAUTHOR_COMPONENTS = f"""WITH RECURSIVE {_RECORDS_CTES},
edges AS MATERIALIZED (SELECT DISTINCT author_id, peer_id FROM pairs),
lowest(author_id, component_id) USING KEY (author_id) AS (
    SELECT author_id, author_id FROM authors
    UNION ALL
    SELECT peer_id, min(changed.component_id)
    FROM lowest changed JOIN edges USING (author_id)
    JOIN recurring.lowest held ON held.author_id = peer_id
    WHERE changed.component_id < held.component_id GROUP BY peer_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest"""

COAUTHOR_DISTANCE = f"""WITH RECURSIVE {_RECORDS_CTES},
edges AS MATERIALIZED (SELECT DISTINCT author_id, peer_id FROM pairs),
reached(author_id, distance) USING KEY (author_id) AS (
    (SELECT author_id, 0::BIGINT FROM bridge GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT DISTINCT peer_id, distance + 1 FROM reached JOIN edges USING (author_id)
    WHERE peer_id NOT IN (SELECT author_id FROM recurring.reached)
)
SELECT author_id, distance FROM authors LEFT JOIN reached USING (author_id)"""

_PAGERANK_STEPS = ", ".join(f"""scores_{step + 1} AS MATERIALIZED (
    SELECT author_id, degree, 0.15 / n + 0.85 * (coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE degree = 0) / n) AS score
    FROM scores_0 LEFT JOIN (
        SELECT peer_id AS author_id, sum(score / degree) AS received
        FROM scores_{step} JOIN edges USING (author_id) GROUP BY peer_id
    ) USING (author_id)
)""" for step in range(20))

COAUTHOR_PAGERANK = f"""WITH {_RECORDS_CTES},
edges AS MATERIALIZED (SELECT DISTINCT author_id, peer_id FROM pairs WHERE author_id <> peer_id),
scores_0 AS MATERIALIZED (
    SELECT author_id, count(peer_id) AS degree, count(*) OVER () AS n, 1 / n AS score
    FROM authors LEFT JOIN edges USING (author_id) GROUP BY author_id
), {_PAGERANK_STEPS}
SELECT author_id, score FROM scores_20"""

JOURNAL_LINEAGES = f"""WITH RECURSIVE {_RECORDS_CTES},
titles AS MATERIALIZED (
    SELECT issn, journal_title, min(pmid) AS id, count(*) AS n FROM articles GROUP BY ALL
),
linked AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM titles a JOIN titles b
    ON a.issn = b.issn OR lower(a.journal_title) = lower(b.journal_title)
),
reach(start, id) AS (
    SELECT id, id FROM titles UNION SELECT start, other FROM reach JOIN linked USING (id)
)
SELECT own.issn, own.journal_title, min(relative.id) AS lineage_id,
    count(*) AS lineage_journals, sum(relative.n)::BIGINT AS lineage_articles
FROM reach JOIN titles own ON own.id = start JOIN titles relative ON relative.id = reach.id
GROUP BY ALL"""

RECORD_HEADERS = f"""WITH {_RECORDS_CTES}
SELECT f.record_no, pmid_text AS pmid, issn, article_title, last_name AS first_author
FROM fields f LEFT JOIN entries e ON e.record_no = f.record_no AND list_position = 1"""

COMPLETE_RECORDS = f"""WITH {_RECORDS_CTES}
SELECT record_no, article_title FROM records WHERE reason IS NULL OR reason = 'bad_pmid'"""

AUTHOR_LIST_ENTRIES = f"WITH {_RECORDS_CTES} SELECT * EXCLUDE (person) FROM entries"

DATE_FORMS = f"""WITH {_RECORDS_CTES}
SELECT year_text AS year, month_text AS month, free_text_date, count(*) AS num_records,
    pub_date AS stored_pub_date, r.year AS stored_year, r.month AS stored_month,
    quarter AS stored_quarter
FROM records r GROUP BY ALL"""

FREE_TEXT_DATE_SLICES = f"""WITH {_RECORDS_CTES}
SELECT free_text_date, count(*) AS num_records, year, month FROM records
WHERE free_text_date IS NOT NULL GROUP BY ALL"""

MONTH_SPELLINGS = f"""WITH {_RECORDS_CTES}
SELECT month_text AS month, count(*) AS num_records,
    (list_position({_MONTHS}, month_text)::BIGINT + 2) // 3 AS quarter
FROM fields GROUP BY month_text"""

JOURNAL_OF_EACH_ARTICLE = f"WITH {_RECORDS_CTES} SELECT pmid, journal_id FROM issues"

JOURNAL_PEAK_OUTPUT = f"""
SELECT issn, journal_title, max(num_articles) AS peak_articles FROM ({JOURNAL_PERIOD_ROLLUP})
WHERE level = 'year' AND year IS NOT NULL GROUP BY ALL"""

CREDITED_NAMES = f"""WITH {_RECORDS_CTES}
SELECT DISTINCT pmid, last_name, fore_name, initials FROM mentions"""

DISPLAY_NAMES = f"WITH {_RECORDS_CTES} SELECT * EXCLUDE (author_id) FROM authors"
