"""DuckDB SQL equivalents of the report store queries, each named after its query function."""

_UPLOAD_CTES = """
named AS (
    SELECT *, len(list_filter([customer, report_year, report_quarter],
            lambda part: part NOT IN ('', '.', '..') AND part NOT LIKE '%/%')) = 3 AS usable,
        printf('%s.%s.%s.pdf', customer, report_year, report_quarter) AS file_name,
        printf('docDB/reports/%s/%s/%s', report_year, report_quarter, customer) AS folder
    FROM report_files
),
winners AS (
    SELECT * FROM named WHERE usable AND content IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY folder ORDER BY uploaded_at DESC, upload_id DESC)
)"""

STORE_REPORTS = f"""WITH {_UPLOAD_CTES}
SELECT customer, report_year, report_quarter, folder || '/' || file_name AS path, upload_id,
    octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM winners"""

EXPORT_REPORT_TREE = f"""WITH {_UPLOAD_CTES}
SELECT folder || '/' || file_name AS path, customer, report_year, report_quarter,
    octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM winners WHERE strlen(file_name) <= 255 AND NOT contains(file_name, chr(0))"""

FETCH_REPORTS = f"""WITH {_UPLOAD_CTES}
SELECT customer, file_name, content FROM winners
WHERE report_year = '2021' AND report_quarter = 'Q2'"""

REPORT_PATHS = f"""WITH {_UPLOAD_CTES}
SELECT upload_id, usable, if(usable, file_name, NULL) AS file_name,
    if(usable, folder, NULL) AS folder
FROM named"""

MISSING_REPORTS = f"""WITH {_UPLOAD_CTES},
filed AS (
    SELECT customer, report_year::BIGINT * 4 + report_quarter[2]::BIGINT - 1 AS period FROM winners
    WHERE regexp_full_match(report_year, '[0-9]{{4}}')
        AND regexp_full_match(report_quarter, 'Q[1-4]')
)
SELECT customer, period // 4 AS year, period % 4 + 1 AS quarter FROM (
    SELECT customer, unnest(range(min(period), max(period))) AS period FROM filed GROUP BY customer
    EXCEPT FROM filed
)"""

UPLOADS_PER_PATH = f"""WITH {_UPLOAD_CTES}
SELECT folder || '/' || file_name AS path, count(*) AS num_uploads
FROM named WHERE usable GROUP BY 1"""
