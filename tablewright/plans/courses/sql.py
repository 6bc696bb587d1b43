"""DuckDB SQL equivalents of the course queries, each named after its query function."""

_AFFNAME = "CASE affiliation WHEN '1' THEN 'PT' WHEN '2' THEN 'FT' WHEN '3' THEN 'Contract' END"
_IMAGE = f"printf('{{Name:%s Email:%s Affiliation:%s}}', name, email, {_AFFNAME})"
_EMAIL_IS_VALID = r"regexp_full_match(email, '(?s).+@.+\..+')"
_LAST_AID = "(SELECT coalesce(max(aid), 0) FROM course_authors)"
_RUN_TIME = "TIMESTAMP '2025-01-01'"

_STATEMENT_CTES = f"""
statements AS (
    SELECT DISTINCT *, coalesce(dml_type = 'INSERT' AND name IS NOT NULL AND {_EMAIL_IS_VALID}
        AND affiliation IN ('1', '2', '3'), false) AS creates
    FROM author_changes
),
births AS (
    SELECT aid, NULL AS born FROM course_authors
    UNION ALL
    SELECT {_LAST_AID} + row_number() OVER (ORDER BY seq), seq FROM statements WHERE creates
),
lives AS (
    SELECT b.aid, born, min(seq) AS died FROM births b LEFT JOIN statements s
    ON s.aid = b.aid AND dml_type = 'DELETE' AND coalesce(seq > born, true) GROUP BY ALL
),
outcomes AS (
    SELECT s.* EXCLUDE (aid), CASE
        WHEN dml_type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_type'
        WHEN dml_type <> 'INSERT' AND (l.aid IS NULL OR seq < l.born OR seq > l.died)
            THEN 'no_match'
        WHEN dml_type = 'INSERT' AND NOT {_EMAIL_IS_VALID} THEN 'invalid_email'
        WHEN dml_type = 'INSERT' AND name || email || affiliation IS NULL THEN 'missing_value'
        WHEN dml_type <> 'DELETE' AND affiliation NOT IN ('1', '2', '3') THEN 'unknown_affiliation'
        ELSE 'applied'
    END AS outcome, if(outcome = 'applied', coalesce(b.aid, s.aid), NULL) AS aid
    FROM statements s LEFT JOIN lives l ON l.aid = s.aid LEFT JOIN births b ON b.born = s.seq
),
states AS (
    SELECT aid, seq, changed_at, dml_type, row_number() OVER life AS version,
        lead(seq) OVER life AS next_seq,
        last_value(name IGNORE NULLS) OVER life AS name,
        last_value(email IGNORE NULLS) OVER life AS email,
        last_value(affiliation IGNORE NULLS) OVER life AS affiliation
    FROM (FROM course_authors UNION ALL BY NAME FROM outcomes WHERE outcome = 'applied')
    WINDOW life AS (PARTITION BY aid ORDER BY seq NULLS FIRST)
)"""

COURSE_AUTHORS = "SELECT * FROM course_authors"

BUILD_AUTHOR_DATABASE = f"""
SELECT aid, name, email, affiliation::BIGINT AS affid, {_AFFNAME} AS affname
FROM course_authors WHERE affiliation IN ('1', '2', '3')"""

AUTHOR_CHANGE_OUTCOMES = (
    f"WITH {_STATEMENT_CTES} SELECT seq, outcome, aid FROM outcomes"
)

AUTHOR_HISTORY = f"""WITH {_STATEMENT_CTES}
SELECT aid, version, name, email, affiliation, seq AS from_seq, next_seq AS to_seq
FROM states WHERE dml_type IS DISTINCT FROM 'DELETE'"""

AUTHORS_AS_OF = f"""
SELECT versions.* FROM ({AUTHOR_HISTORY}) versions,
    (SELECT max(seq) AS as_of FROM author_changes WHERE changed_at < '2024-07-01')
WHERE (from_seq IS NULL OR from_seq <= as_of) AND coalesce(to_seq > as_of, true)"""

APPLY_AUTHOR_CHANGES = f"""
SELECT aid, name, email, affiliation, from_seq AS last_seq
FROM ({AUTHOR_HISTORY}) WHERE to_seq IS NULL"""

AUTHOR_AUDIT_LOG = f"""WITH {_STATEMENT_CTES},
images AS (
    SELECT seq, aid, changed_at AS dml_timestamp, dml_type,
        lag({_IMAGE}) OVER (PARTITION BY aid ORDER BY version) AS old_row_data,
        if(dml_type = 'DELETE', NULL, {_IMAGE}) AS new_row_data
    FROM states
)
SELECT row_number() OVER (ORDER BY seq) AS audit_id, * FROM images WHERE seq IS NOT NULL"""

INSERT_AUTHORS_ATOMIC = f"""WITH {_STATEMENT_CTES},
valid AS (
    SELECT *, min(seq) OVER batch AS first_seq FROM statements WHERE dml_type = 'INSERT'
    WINDOW batch AS (PARTITION BY batch_id) QUALIFY bool_and(creates) OVER batch
)
SELECT {_LAST_AID} + row_number() OVER (ORDER BY first_seq, seq) AS aid,
    batch_id, seq, name, email, affiliation, {_IMAGE} AS new_row_data
FROM valid"""

UPDATE_AUTHORS_WHERE = f"""
SELECT *, if(matched, {_IMAGE}, NULL) AS new_row_data FROM (
    SELECT aid, name, if(matched, lower(email), email) AS email,
        if(matched, '2', affiliation) AS affiliation, matched,
        if(matched, image, NULL) AS old_row_data
    FROM (SELECT *, affiliation <> '3' AS matched, {_IMAGE} AS image FROM course_authors)
)"""

_DELETE_ENTRIES = f"""
SELECT row_number() OVER (ORDER BY aid) AS audit_id, aid, {_RUN_TIME} AS dml_timestamp,
    'DELETE' AS dml_type, {_IMAGE} AS old_row_data, NULL::VARCHAR AS new_row_data
FROM course_authors"""

DELETE_AUTHORS_WHERE = f"{_DELETE_ENTRIES} WHERE affiliation NOT IN ('1', '2')"

COURSE_TABLE_SIZES = f"""
SELECT 'authors' AS table_name, count({_AFFNAME}) AS row_count FROM course_authors
UNION ALL SELECT 'author_rejects', count(*) - count({_AFFNAME}) FROM course_authors
UNION ALL VALUES ('affiliations', 3), ('modules', 0), ('author_module', 0)"""

AFFILIATED_AUTHORS = f"SELECT aid, name, affname FROM ({BUILD_AUTHOR_DATABASE})"

REQUESTED_AFFILIATIONS = f"""
SELECT DISTINCT affiliation, seq, {_AFFNAME} AS affname FROM author_changes"""

AUTHOR_IMAGES = f"SELECT aid, {_IMAGE} AS row_data FROM course_authors"

NEXT_AUTHOR_IDS = (
    f"WITH {_STATEMENT_CTES} SELECT born AS seq, aid FROM births WHERE born IS NOT NULL"
)

STORED_APPLICATIONS = """
SELECT DISTINCT seq, changed_at::DATE AS applied_on, NULL::BIGINT AS aid, name, email
FROM author_changes WHERE dml_type = 'INSERT'"""

TRAIL_OF_BATCH_INSERTS = f"""
SELECT row_number() OVER (ORDER BY aid) AS audit_id, aid, changed_at AS dml_timestamp,
    'INSERT' AS dml_type, NULL::VARCHAR AS old_row_data, new_row_data
FROM ({INSERT_AUTHORS_ATOMIC})
JOIN (SELECT DISTINCT seq, changed_at FROM author_changes) USING (seq)"""

TRAIL_OF_EMAIL_CLEANUP = f"""
SELECT row_number() OVER (ORDER BY aid) AS audit_id, aid, {_RUN_TIME} AS dml_timestamp,
    'UPDATE' AS dml_type, old_row_data, {_IMAGE} AS new_row_data
FROM (
    SELECT * REPLACE (lower(trim(email, ' ')) AS email), {_IMAGE} AS old_row_data
    FROM course_authors a WHERE a.email <> lower(trim(a.email, ' '))
)"""

TRAIL_OF_UNREACHABLE_REMOVAL = f"{_DELETE_ENTRIES} WHERE NOT {_EMAIL_IS_VALID}"
