"""Table definitions for the normalized publication schema and the derived warehouse tables."""

from tablewright.sources.database import Table

ROOT_TAG = "Publications"
RECORD_TAG = "Article"
RECORD_COLUMNS = "record_no bigint, received_at timestamp_ntz, record_xml string"

# Natural keys, compared with exact, null-safe string equality.
AUTHOR_KEY = ("last_name", "fore_name", "initials")
JOURNAL_KEY = ("issn", "journal_title")
ISSUE_KEY = (*JOURNAL_KEY, "pub_date")

# One row per journal and publication date.
JOURNALS = Table(
    "journals",
    """journal_id bigint not null, issn string, journal_title string, pub_date string,
    year string, month string, quarter string""",
    key=("journal_id",),
)
# record_no and received_at identify the source record of the article's current version.
ARTICLES = Table(
    "articles",
    """pmid bigint not null, journal_id bigint not null, article_title string not null,
    record_no bigint not null, received_at timestamp_ntz""",
    key=("pmid",),
    foreign_keys=(("journal_id", JOURNALS),),
)
AUTHORS = Table(
    "authors",
    """author_id bigint not null, last_name string, fore_name string not null,
    initials string not null""",
    key=("author_id",),
)
ARTICLE_AUTHOR = Table(
    "article_author",
    "pmid bigint not null, author_id bigint not null",
    key=("pmid", "author_id"),
    foreign_keys=(("pmid", ARTICLES), ("author_id", AUTHORS)),
    match_on=("pmid",),
)
REJECTED_RECORDS = Table(
    "rejected_records",
    "record_no bigint not null, reason string not null, record_xml string",
    key=("record_no",),
)
NORMALIZED_TABLES = (JOURNALS, ARTICLES, AUTHORS, ARTICLE_AUTHOR)

# Fact keys affected by each batch since the initial load, used for incremental warehouse refreshes.
TOUCHED_AUTHORS = Table(
    "touched_authors", "change_no bigint not null, author_id bigint not null"
)
TOUCHED_JOURNALS = Table(
    "touched_journals", "change_no bigint not null, issn string, journal_title string"
)

AUTHOR_FACTS = Table(
    "author_facts",
    "author_id bigint not null, author_name string, num_articles bigint, num_coauthors bigint",
    key=("author_id",),
)
JOURNAL_FACTS = Table(
    "journal_facts",
    """issn string, journal_name string, numsum bigint, yearnum bigint,
    avg_articles_per_year bigint, avg_articles_per_quarter bigint, avg_articles_per_month bigint""",
    key=("issn", "journal_name"),
)
TOP_AUTHORS = Table(
    "top_authors",
    "place bigint, author_id bigint, author_name string, num_articles bigint",
)
TOP_JOURNAL = Table(
    "top_journal", "issn string, journal_name string, avg_articles_per_year bigint"
)
WAREHOUSE_TABLES = (AUTHOR_FACTS, JOURNAL_FACTS, TOP_AUTHORS, TOP_JOURNAL)

# Fact rows rejected during the most recent publish to a relational database.
UNPUBLISHED_AUTHORS = Table(
    "unpublished_authors", f"{AUTHOR_FACTS.columns}, reason string"
)
UNPUBLISHED_JOURNALS = Table(
    "unpublished_journals", f"{JOURNAL_FACTS.columns}, reason string"
)

JOURNAL_PERIODS = Table(
    "journal_periods",
    """level string, issn string, journal_title string, year string, quarter bigint, month bigint,
    num_articles bigint""",
)
AUTHOR_YEARLY_FACTS = Table(
    "author_yearly_facts",
    """author_id bigint, year bigint, num_articles bigint, articles_to_date bigint,
    num_coauthors bigint, new_coauthors bigint""",
    key=("author_id", "year"),
)
JOURNAL_AUTHOR_SKETCHES = Table(
    "journal_author_sketches",
    "issn string, journal_title string, year string, num_articles bigint, author_sketch binary",
    key=(*JOURNAL_KEY, "year"),
)
