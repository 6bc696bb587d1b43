"""DuckDB reference SQL for the incident queries, named after the corresponding functions."""

_STRIKE_CTES = r"""
cells AS (
    SELECT line_no, rid AS raw_rid, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM strike_records
),
screened AS (
    SELECT *, try_cast(trim(rid, ' ') AS BIGINT) AS id, CASE
        WHEN NOT regexp_full_match(rid, ' *[+-]?[0-9]{1,18} *') THEN 'bad_rid'
        WHEN pilot_warned_flag NOT IN ('Y', 'N') THEN 'bad_flag'
        WHEN sky_conditions NOT IN ('No Cloud', 'Some Cloud', 'Overcast') THEN 'bad_sky'
        WHEN 'NA' IN (aircraft, airport, flight_date, airline, origin, flight_phase, altitude_ft)
            THEN 'missing_value'
        WHEN greatest(length(airline), length(aircraft), length(altitude_ft)) > 255 THEN 'too_long'
    END AS reason,
    CASE WHEN regexp_matches(flight_date, '^\d\d?/\d\d?/\d{4}( |$)')
        THEN try_strptime(split_part(flight_date, ' ', 1), '%m/%d/%Y')::DATE
    END AS incident_date,
    CASE
        WHEN flight_phase IN ('Take-off run', 'Climb') THEN 'takeoff'
        WHEN flight_phase = 'Descent' THEN 'inflight'
        WHEN flight_phase IN ('Approach', 'Landing Roll') THEN 'landing'
        ELSE 'unknown'
    END AS phase
    FROM cells
),
kept AS (
    SELECT * FROM screened WHERE reason IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
airports AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS airport_id,
        arg_min(airport, line_no) AS airport_name, arg_min(origin, line_no) AS state,
        lower(airport) AS airport_key, lower(origin) AS state_key
    FROM kept GROUP BY airport_key, state_key
),
incidents AS (
    SELECT id AS rid, incident_date, airport_id, state_key, airline, aircraft,
        phase AS flight_phase, altitude_ft AS altitude, sky_conditions,
        list_position(['No Cloud', 'Some Cloud', 'Overcast'], sky_conditions)::BIGINT
            AS condition_id,
        pilot_warned_flag = 'Y' AS warning
    FROM kept JOIN airports ON airport_key = lower(airport) AND state_key = lower(origin)
    WHERE lower(airline) <> 'military'
)"""

_REQUEST_CTES = """
dated AS (
    SELECT DISTINCT *, CASE WHEN flight_year BETWEEN 1 AND 9999
        THEN try(make_date(flight_year, flight_month, flight_day)) END AS incident_date
    FROM incident_requests
),
checked AS (
    SELECT *, CASE
        WHEN flight_year NOT BETWEEN 1900 AND year(requested_at)
            THEN 'Invalid flight_year_value value'
        WHEN flight_month NOT BETWEEN 1 AND 12 THEN 'Invalid flight_month_value value'
        WHEN flight_day NOT BETWEEN 1 AND 31 THEN 'Invalid flight_day_value value'
        WHEN lower(pilot_warned_flag) NOT IN ('y', 'n') THEN 'Invalid pilot_warned_flag value'
        WHEN lower(sky_conditions) NOT IN ('no cloud', 'some cloud', 'overcast')
            THEN 'Invalid sky_conditions value'
        WHEN flight_year + flight_month + flight_day IS NOT NULL AND incident_date IS NULL
            THEN 'Impossible date'
        WHEN aircraft || airport || airline || origin || sky_conditions || altitude_ft IS NULL
            THEN 'Missing value'
        WHEN greatest(length(aircraft), length(airport), length(airline), length(origin),
            length(flight_phase), length(altitude_ft)) > 255 THEN 'Value too long'
    END AS reason
    FROM dated
)"""

_ADDED_INCIDENT_CTES = f"""{_STRIKE_CTES}, {_REQUEST_CTES},
accepted AS (
    SELECT *, lower(airport) AS airport_key, lower(origin) AS state_key
    FROM checked WHERE reason IS NULL
),
merged_airports AS (
    SELECT *, false AS is_new FROM airports
    UNION ALL
    SELECT (SELECT count(*) FROM airports) + row_number() OVER (ORDER BY min(seq)),
        arg_min(airport, seq), arg_min(origin, seq), airport_key, state_key, true
    FROM accepted ANTI JOIN airports USING (airport_key, state_key)
    GROUP BY airport_key, state_key
)"""

_LOADED_COLUMNS = """rid, aircraft, airport, flight_date, airline, origin, flight_phase,
    sky_conditions, pilot_warned_flag, altitude_ft"""

CSV_SCAN = f"""
SELECT line_no, nullif(coalesce(COLUMNS(* EXCLUDE (line_no)), ''), 'NA')
FROM (SELECT line_no, {_LOADED_COLUMNS}, remarks FROM strike_records)"""

LOAD_INCIDENTS = (
    f"WITH {_STRIKE_CTES} SELECT * EXCLUDE (state_key, sky_conditions) FROM incidents"
)

REJECT_STRIKE_ROWS = f"""WITH {_STRIKE_CTES}
SELECT line_no, raw_rid AS rid, coalesce(reason, 'repeated_rid') AS reason
FROM screened ANTI JOIN kept USING (line_no)"""

LOAD_AIRPORTS = f"""WITH {_STRIKE_CTES}
SELECT airport_id, airport_name, state, NULL::VARCHAR AS airport_code FROM airports"""

VALIDATE_INCIDENT_REQUESTS = f"""WITH {_REQUEST_CTES}
SELECT seq, reason IS NULL AS accepted, reason FROM checked"""

ADD_INCIDENTS = f"""WITH {_ADDED_INCIDENT_CTES}
SELECT seq, (SELECT coalesce(max(rid), 0) FROM incidents) + row_number() OVER (ORDER BY seq) AS rid,
    incident_date, airport_id, airline, aircraft,
    CASE
        WHEN lower(flight_phase) IN ('take-off run', 'climb') THEN 'takeoff'
        WHEN lower(flight_phase) = 'descent' THEN 'inflight'
        WHEN lower(flight_phase) IN ('approach', 'landing roll') THEN 'landing'
        ELSE 'unknown'
    END AS flight_phase,
    altitude_ft AS altitude,
    list_position(['no cloud', 'some cloud', 'overcast'], lower(sky_conditions))::BIGINT
        AS condition_id,
    coalesce(lower(pilot_warned_flag) = 'y', false) AS warning
FROM accepted JOIN merged_airports USING (airport_key, state_key)"""

UPSERT_AIRPORTS = f"""WITH {_ADDED_INCIDENT_CTES}
SELECT airport_id, airport_name, state, is_new, count(seq) AS num_requests
FROM merged_airports LEFT JOIN accepted USING (airport_key, state_key) GROUP BY ALL"""

PURGE_INCIDENTS = f"""WITH {_STRIKE_CTES}
SELECT airline, count(*) AS rows_before,
    count(*) FILTER (lower(airline) <> 'military') AS rows_after
FROM kept GROUP BY airline"""

INCIDENT_TOP_AIRLINES = f"""WITH {_STRIKE_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, min(i.airline)) AS place,
    min(i.airline) AS airline, count(*) AS num_incidents
FROM incidents i GROUP BY lower(i.airline) QUALIFY place <= 10"""

INCIDENT_BUSY_PHASES = f"""WITH {_STRIKE_CTES}
SELECT flight_phase, count(*) AS num_incidents FROM incidents
GROUP BY flight_phase QUALIFY count(*) > avg(count(*)) OVER ()"""

INCIDENT_PEAK_MONTH = f"""WITH {_STRIKE_CTES}
SELECT month(incident_date) AS month, count(*) AS num_incidents FROM incidents
GROUP BY 1 QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1"""

INCIDENT_YEARLY_COUNTS = f"""WITH {_STRIKE_CTES}
SELECT year(incident_date) AS year, count(*) AS num_incidents FROM incidents
WHERE incident_date BETWEEN '2005-01-01' AND '2011-12-31' GROUP BY 1 ORDER BY 1"""

_STORED_TABLES = {
    "conditions": "FROM range(3)",
    "airports": UPSERT_AIRPORTS,
    "incidents": f"SELECT rid FROM ({LOAD_INCIDENTS}) UNION SELECT rid FROM ({ADD_INCIDENTS})",
    "strike_rejects": REJECT_STRIKE_ROWS,
    "request_rejects": f"FROM ({VALIDATE_INCIDENT_REQUESTS}) WHERE NOT accepted",
    "incident_top_airlines": INCIDENT_TOP_AIRLINES,
    "incident_busy_phases": INCIDENT_BUSY_PHASES,
    "incident_peak_month": INCIDENT_PEAK_MONTH,
    "incident_yearly_counts": INCIDENT_YEARLY_COUNTS,
}
INCIDENT_DATABASE_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _STORED_TABLES.items()
)

INCIDENT_CUBE = f"""WITH {_STRIKE_CTES}
SELECT grouping(state_key, year, flight_phase, sky_conditions)::BIGINT AS rolled_up,
    state_key AS state, year, flight_phase, sky_conditions,
    count(*) AS num_incidents, count(*) FILTER (warning) AS num_warned
FROM (SELECT *, year(incident_date) AS year FROM incidents)
GROUP BY CUBE (state_key, year, flight_phase, sky_conditions) HAVING count(*) > 0"""

DUPLICATE_INCIDENTS = f"""WITH {_STRIKE_CTES}
SELECT rid, min(rid) OVER alike AS first_rid, count(*) OVER alike AS group_size
FROM incidents WHERE incident_date IS NOT NULL
WINDOW alike AS (PARTITION BY incident_date, flight_phase, replace(altitude, ',', ''),
    airport_id, lower(airline), lower(aircraft))
QUALIFY rid > first_rid"""

# DuckDB computes Levenshtein distance on bytes, so map each pair's characters to single bytes first.
AIRPORT_NAME_VARIANTS = f"""WITH {_STRIKE_CTES},
pairs AS (
    SELECT a.airport_id, b.airport_id AS other_id, a.airport_name, b.airport_name AS other_name,
        array_to_string(list_distinct(string_split(a.airport_key || b.airport_key, '')), '') AS used
    FROM airports a JOIN airports b ON a.state_key = b.state_key AND a.airport_id < b.airport_id
),
bytes AS (SELECT string_agg(chr(code::INT), '' ORDER BY code) AS plain FROM range(1, 128) t(code))
SELECT * EXCLUDE (used, plain), levenshtein(translate(lower(airport_name), used, plain),
    translate(lower(other_name), used, plain)) AS distance
FROM pairs, bytes WHERE distance BETWEEN 1 AND 2"""

LABELLED_STRIKES = """
SELECT line_no AS "Line No", airport AS "Airport", flight_date AS "Flight Date"
FROM strike_records"""

RENUMBERED_LINES = """
SELECT line_no, row_number() OVER (ORDER BY line_no) AS position FROM strike_records"""

ROWS_WITH_INTEGER_ID = f"""WITH {_STRIKE_CTES}
SELECT line_no, id AS rid FROM screened WHERE reason IS DISTINCT FROM 'bad_rid'"""

ROWS_WITH_KNOWN_CODES = """
SELECT line_no, sky_conditions, pilot_warned_flag FROM strike_records
WHERE sky_conditions IN ('No Cloud', 'Some Cloud', 'Overcast')
    AND pilot_warned_flag IN ('Y', 'N')"""

COMPLETE_ROWS = f"""WITH {_STRIKE_CTES}
SELECT line_no, {_LOADED_COLUMNS} FROM cells WHERE 'NA' NOT IN ({_LOADED_COLUMNS})"""

DAYS_AS_WRITTEN = """
SELECT string_split(flight_date, ' ')[1] AS day_text, count(*) AS num_rows
FROM strike_records GROUP BY 1"""

PARSED_DATES = f"""WITH {_STRIKE_CTES}
SELECT line_no, r.flight_date, incident_date FROM strike_records r JOIN screened USING (line_no)"""

PARSED_MEASUREMENTS = """
SELECT line_no,
    try_cast(regexp_extract(replace(altitude_ft, ',', ''), '^[0-9]{1,9}$') AS BIGINT) AS feet,
    try_cast(regexp_extract(replace(speed_kt, ',', ''), '^[0-9]{1,9}$') AS BIGINT) AS knots,
    (CASE damage WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END)::BIGINT AS damaged
FROM strike_records"""

PARSED_WARNINGS = """
SELECT line_no, CASE pilot_warned_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS warning
FROM strike_records"""

PHASE_TRANSLATIONS = f"""WITH {_STRIKE_CTES}
SELECT r.flight_phase, count(*) AS num_rows, phase AS stored_phase
FROM strike_records r JOIN screened USING (line_no) GROUP BY ALL"""

ROWS_PER_SKY_CONDITION = """
SELECT condition_name, id::BIGINT AS condition_id, '' AS explanation, count(line_no) AS num_rows
FROM (VALUES (1, 'No Cloud'), (2, 'Some Cloud'), (3, 'Overcast')) c(id, condition_name)
LEFT JOIN strike_records ON sky_conditions = condition_name GROUP BY condition_name, id"""

FIRST_ROW_PER_AIRLINE = """
SELECT airline, line_no, rid, flight_date FROM strike_records
QUALIFY line_no = min(line_no) OVER (PARTITION BY airline)"""

INCIDENTS_IN_YEARS = f"""WITH {_STRIKE_CTES}
SELECT rid, incident_date FROM incidents
WHERE incident_date BETWEEN '2005-01-01' AND '2011-12-31'"""

INCIDENTS_PER_MONTH = f"""WITH {_STRIKE_CTES}
SELECT year(incident_date) AS year, month(incident_date) AS month, flight_phase,
    count(*) AS num_incidents
FROM incidents GROUP BY ALL"""

BUSY_STATES = f"""WITH {_STRIKE_CTES}
SELECT state_key AS state, count(*) AS num_incidents FROM incidents
GROUP BY state_key QUALIFY count(*) > avg(count(*)) OVER ()"""

HIGHEST_STRIKES = f"""
SELECT line_no, feet FROM ({PARSED_MEASUREMENTS}) QUALIFY feet = max(feet) OVER ()"""

REQUESTS_PER_REASON = f"""WITH {_REQUEST_CTES}
SELECT reason, count(*) AS num_requests FROM checked GROUP BY reason"""

REQUESTED_DATES = f"WITH {_REQUEST_CTES} SELECT seq, incident_date FROM dated"

REQUESTS_FOR_PAST_DAYS = f"{REQUESTED_DATES} WHERE epoch(incident_date) <= epoch(now())"

AIRPORT_OF_EACH_REQUEST = f"SELECT seq, airport_id FROM ({ADD_INCIDENTS})"

AIRPORT_OCCURRENCES = """
SELECT 'export' AS source, airport, origin FROM strike_records
UNION ALL SELECT 'request', airport, origin FROM incident_requests"""
