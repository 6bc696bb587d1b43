"""DuckDB reference SQL for the integrity checks, each named after its query function."""

CHECK_NOT_NULL = """
SELECT DISTINCT seq, column_name FROM incident_requests UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (aircraft, airport, airline, origin, sky_conditions, altitude_ft)
) WHERE cell IS NULL"""

CHECK_DOMAIN = """
SELECT line_no, column_name,
    if(column_name IN ('pilot_warned_flag', 'sky_conditions'), 'allowed_set', 'max_length') AS rule,
    cell AS value
FROM strike_records UNPIVOT (
    cell FOR column_name IN (pilot_warned_flag, sky_conditions, airline, aircraft, altitude_ft)
) WHERE CASE column_name
    WHEN 'pilot_warned_flag' THEN cell NOT IN ('Y', 'N')
    WHEN 'sky_conditions' THEN cell NOT IN ('No Cloud', 'Some Cloud', 'Overcast')
    ELSE length(cell) > 255 END"""

CHECK_EMAIL = r"""
SELECT DISTINCT seq, email, 'Invalid email address' AS reason FROM author_changes
WHERE dml_type = 'INSERT' AND NOT regexp_full_match(email, '(?s).+@.+\..+')"""

CHECK_PRIMARY_KEY = """
SELECT table_name, key_1, key_2, if(has_null, 'null_key', 'repeated_key') AS reason,
    count(*) AS row_count
FROM (
    SELECT 'strike_records', rid, NULL, rid IS NULL FROM strike_records
    UNION ALL
    SELECT 'worker_titles', worker_ref_id::VARCHAR, worker_title,
        worker_ref_id IS NULL OR worker_title IS NULL
    FROM worker_titles
) t(table_name, key_1, key_2, has_null)
GROUP BY table_name, key_1, key_2, has_null HAVING has_null OR count(*) > 1"""

CHECK_FOREIGN_KEY = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'worker_titles', worker_ref_id
    FROM worker_titles ANTI JOIN workers ON worker_id = worker_ref_id
    UNION ALL SELECT 'worker_bonuses', worker_ref_id
    FROM worker_bonuses ANTI JOIN workers ON worker_id = worker_ref_id
    UNION ALL SELECT 'albums', artist_id FROM albums ANTI JOIN artists USING (artist_id)
    UNION ALL SELECT 'tracks', album_id FROM tracks ANTI JOIN albums USING (album_id)
) t(child_table, missing_key) WHERE missing_key IS NOT NULL GROUP BY ALL"""
