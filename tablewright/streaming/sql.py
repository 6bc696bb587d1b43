"""DuckDB reference SQL for each stream's final table, named after the matching entry point."""

from tablewright.plans.courses import sql as courses
from tablewright.plans.documents import sql as documents
from tablewright.plans.incidents import sql as incidents
from tablewright.plans.invoices import sql as invoices
from tablewright.plans.publications import sql as publications

AUDIT_STREAM = f"SELECT * EXCLUDE (audit_id) FROM ({courses.AUTHOR_AUDIT_LOG})"

LOAD_INCIDENTS_STREAM = incidents.INCIDENTS_PER_MONTH

REQUEST_OUTCOMES_STREAM = f"""
SELECT requested_at::DATE AS request_day, coalesce(reason, 'Accepted') AS outcome,
    count(DISTINCT seq) AS num_requests
FROM incident_requests JOIN ({incidents.VALIDATE_INCIDENT_REQUESTS}) USING (seq) GROUP BY ALL"""

JOURNAL_FACTS_STREAM = publications.JOURNAL_FACTS

AUTHOR_FACTS_STREAM = f"SELECT * EXCLUDE (author_id) FROM ({publications.AUTHOR_FACTS})"

STORE_REPORTS_STREAM = f"""
SELECT stored.* EXCLUDE (path), count(content) AS num_uploads
FROM ({documents.STORE_REPORTS}) stored
JOIN report_files USING (customer, report_year, report_quarter) GROUP BY ALL"""

DISCOUNT_INVOICES_STREAM = invoices.DISCOUNT_QUOTES
