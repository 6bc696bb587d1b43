"""DuckDB SQL equivalents of the media store queries, each named after its query function."""

from tablewright.plans.hr import sql as hr
from tablewright.plans.invoices import sql as invoices

_HAS_PURCHASE = """
EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey AND o_orderpriority = '1-URGENT')"""

_TRACK_ARTIST_JOIN = (
    "tracks JOIN albums USING (album_id) JOIN artists USING (artist_id)"
)

_MEDIA_TYPES = """(VALUES (1, 'Compressed audio'), (2, 'Lossless audio'), (3, 'Protected audio'),
    (4, 'Video'), (5, 'Surround audio'), (6, 'Tape transfer')) m(media_type_code, media_type)"""

BUYERS = f"SELECT c_custkey, c_name, c_nationkey, c_mktsegment FROM customer WHERE {_HAS_PURCHASE}"

NON_BUYERS = (
    f"SELECT count(*) AS no_purchase_customers FROM customer WHERE NOT {_HAS_PURCHASE}"
)

BUYERS_BY_STATE = f"""
SELECT n_name AS state, count(*) AS no_of_unique_customers
FROM customer JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey
WHERE r_name = 'AMERICA' AND {_HAS_PURCHASE} GROUP BY 1 ORDER BY 1"""

TRACKS_PER_ALBUM = """
SELECT title, count(*) AS no_of_tracks FROM tracks JOIN albums USING (album_id) GROUP BY 1"""

TRACKS_PER_TYPE = f"""
SELECT media_type, count(track_id) AS no_of_tracks
FROM {_MEDIA_TYPES} LEFT JOIN tracks USING (media_type_code) GROUP BY 1"""

TITLE_SEARCH = (
    "SELECT count(*) FILTER (title ILIKE '%symphony%') AS no_of_albums FROM albums"
)

ARTIST_HOURS = f"""
SELECT name AS artist,
    (((sum(milliseconds) + 18000) // 36000)::BIGINT * 0.01)::DECIMAL(18, 2) AS time_in_hour
FROM {_TRACK_ARTIST_JOIN} GROUP BY 1"""

TOP_ARTIST = f"""
SELECT name AS artist, count(*) AS no_of_tracks FROM {_TRACK_ARTIST_JOIN}
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 1"""

MULTI_GENRE_ARTISTS = f"""
SELECT name AS artist, count(DISTINCT genre_code) AS no_of_distinct_genres FROM {_TRACK_ARTIST_JOIN}
WHERE genre_code BETWEEN 1 AND 25 GROUP BY 1 HAVING no_of_distinct_genres > 3"""

_UNCHANGED_TABLES = (
    "customer lineitem part nation region artists albums tracks workers".split()
)
_STORED_TABLE_QUERIES = {name: f"FROM {name}" for name in _UNCHANGED_TABLES} | {
    "orders": f"""SELECT orders.*, disc_price
        FROM orders LEFT JOIN ({invoices.DISCOUNT_QUOTES}) ON invoice_id = o_orderkey""",
    "media_buyers": BUYERS,
    "media_tracks_per_album": TRACKS_PER_ALBUM,
    "media_tracks_per_type": TRACKS_PER_TYPE,
    "media_average_age": hr.AVERAGE_AGE,
    "media_buyers_by_state": BUYERS_BY_STATE,
    "media_non_buyers": NON_BUYERS,
    "media_title_search": TITLE_SEARCH,
    "media_artist_hours": ARTIST_HOURS,
    "media_top_artist": TOP_ARTIST,
    "media_multi_genre_artists": MULTI_GENRE_ARTISTS,
}

MEDIA_STORE_RUN = "\nUNION ALL".join(f"""
SELECT '{name}' AS table_name, column_name, position, CASE column_type WHEN 'VARCHAR' THEN 'string'
    WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
    END AS data_type, (SELECT count(*) FROM ({query})) AS row_count, num_values
FROM (SELECT *, row_number() OVER () AS position FROM (DESCRIBE {query})) JOIN (
    FROM (SELECT count(COLUMNS(*)) FROM ({query}))
    UNPIVOT (num_values FOR column_name IN (COLUMNS(*)))
) USING (column_name)""" for name, query in _STORED_TABLE_QUERIES.items())

ALBUMS_LIKE = "SELECT * FROM albums WHERE strpos(lower(title), 'symphony') > 1"

TRACK_CREDITS = f"""
SELECT track_id, title, name AS artist, media_type
FROM {_TRACK_ARTIST_JOIN} JOIN {_MEDIA_TYPES} USING (media_type_code)"""

ARTISTS_WITH_ALBUMS = "SELECT * FROM artists SEMI JOIN albums USING (artist_id)"

ALBUMS_WITHOUT_TRACKS = "SELECT * FROM albums ANTI JOIN tracks USING (album_id)"

ALBUMS_PER_ARTIST = """
SELECT artist_id, name, count(album_id) AS num_albums
FROM artists LEFT JOIN albums USING (artist_id) GROUP BY ALL"""

PLAYING_TIME_BY_GENRE_AND_TYPE = """
SELECT genre_code, media_type_code, count(*) AS num_tracks,
    sum(milliseconds)::BIGINT AS total_milliseconds, avg(milliseconds) AS mean_milliseconds
FROM tracks GROUP BY ALL"""

BOX_SETS = """
SELECT album_id, count(album_id) AS num_tracks FROM tracks GROUP BY 1 HAVING num_tracks > 20"""

TRACK_MINUTES = """
SELECT track_id, ((milliseconds + 300) // 600 * 0.01)::DECIMAL(18, 2) AS minutes,
    round_even(milliseconds / 60000, 0)::BIGINT AS whole_minutes
FROM tracks"""

DISCS_PER_ALBUM = """
SELECT album_id, ceil(sum(milliseconds) / 4440000)::BIGINT AS num_discs FROM tracks GROUP BY 1"""

GENRE_PAIRS = """
WITH links AS (SELECT DISTINCT album_id, genre_code FROM tracks WHERE genre_code BETWEEN 1 AND 25)
SELECT a.genre_code, b.genre_code AS other_code, count(*) AS num_albums
FROM links a JOIN links b USING (album_id) GROUP BY ALL"""
