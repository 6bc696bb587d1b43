"""DuckDB reference SQL for loading unnumbered files, named after the corresponding function."""

from tablewright.plans.incidents import sql as incidents
from tablewright.plans.publications import sql as publications

LOAD_UNNUMBERED_FILES = f"""
SELECT 'strikes' AS source, rid AS id, NULL::BIGINT AS author_id,
    row_number() OVER (ORDER BY line_no) AS ordinal, airport_id AS dimension_id, airline AS label
FROM ({incidents.LOAD_INCIDENTS}) JOIN (
    SELECT line_no, try_cast(rid AS BIGINT) AS rid
    FROM strike_records ANTI JOIN ({incidents.REJECT_STRIKE_ROWS}) USING (line_no)
) USING (rid)
UNION ALL
SELECT 'articles', pmid, author_id, dense_rank() OVER (ORDER BY record_no), journal_id,
    stored.article_title
FROM ({publications.NORMALIZE_ARTICLES}) stored JOIN ({publications.XML_SCAN}) USING (pmid)
WHERE status = 'loaded'"""
