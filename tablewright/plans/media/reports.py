"""Standard media store reports. ``read`` loads a source table by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_time
from tablewright.plans.hr import reports as hr_reports
from tablewright.plans.hr.queries import AGE_REFERENCE_DATE
from tablewright.plans.media import catalogue, customers
from tablewright.sources.tables import literal_table

Reader = Callable[[str], DataFrame]

# Orders of this priority count as purchases.
PURCHASE_PRIORITY = "1-URGENT"
HOME_COUNTRY = "AMERICA"
SEARCH_WORD = "symphony"
GENRE_COUNT_THRESHOLD = 3

CATALOGUE = ("artists", "albums", "tracks")


def media_types(spark: SparkSession) -> DataFrame:
    """Build the media type lookup table."""
    schema = "media_type_code bigint, media_type string"
    return literal_table(spark, catalogue.MEDIA_TYPES.items(), schema)


def _read_sales_tables(read: Reader, priority: str) -> list[DataFrame]:
    return [
        read("customer"),
        read("orders").filter(F.col("o_orderpriority") == priority),
    ]


def buyers(read: Reader, priority: str = PURCHASE_PRIORITY) -> DataFrame:
    """Return the key, name, state and segment of each customer with a purchase."""
    buyers_df = customers.buyers(*_read_sales_tables(read, priority))
    return buyers_df.select("c_custkey", "c_name", "c_nationkey", "c_mktsegment")


def non_buyers(read: Reader, priority: str = PURCHASE_PRIORITY) -> DataFrame:
    """Count the customers without a purchase."""
    non_buyers_df = customers.non_buyers(*_read_sales_tables(read, priority))
    return non_buyers_df.agg(F.count("*").alias("no_purchase_customers"))


def buyers_by_state(
    read: Reader, country: str = HOME_COUNTRY, priority: str = PURCHASE_PRIORITY
) -> DataFrame:
    """Count the buyers in each state of ``country``."""
    states = customers.get_country_states(read("nation"), read("region"), country)
    return customers.buyers_by_state(*_read_sales_tables(read, priority), states)


def tracks_per_type(read: Reader) -> DataFrame:
    """Count the tracks for each media type in the lookup table."""
    tracks = read("tracks")
    return catalogue.tracks_per_type(media_types(tracks.sparkSession), tracks)


def multi_genre_artists(
    read: Reader, more_than: int = GENRE_COUNT_THRESHOLD
) -> DataFrame:
    """Return the artists whose number of distinct known genres exceeds ``more_than``."""
    artists, albums, tracks = map(read, CATALOGUE)
    genres = literal_table(
        tracks.sparkSession, zip(catalogue.GENRE_CODES), "genre_code bigint"
    )
    return catalogue.multi_genre_artists(artists, albums, tracks, genres, more_than)


# Report builders, keyed by output table name.
REPORTS: dict[str, Callable[[Reader], DataFrame]] = {
    "media_buyers": buyers,
    "media_tracks_per_album": lambda read: catalogue.tracks_per_album(
        *map(read, CATALOGUE[1:])
    ),
    "media_tracks_per_type": tracks_per_type,
    "media_average_age": lambda read: hr_reports.average_age(
        read("workers"), utc_time(AGE_REFERENCE_DATE)
    ),
    "media_buyers_by_state": buyers_by_state,
    "media_non_buyers": non_buyers,
    "media_title_search": lambda read: catalogue.albums_with_word(
        read("albums"), SEARCH_WORD
    ),
    "media_artist_hours": lambda read: catalogue.artist_hours(*map(read, CATALOGUE)),
    "media_top_artist": lambda read: catalogue.top_artist(*map(read, CATALOGUE)),
    "media_multi_genre_artists": multi_genre_artists,
}
