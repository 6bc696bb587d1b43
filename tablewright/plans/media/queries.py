"""Entry points over the catalogue and the tables ``customer`` and ``orders`` in ``data_dir``."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.media import catalogue, jobs, reports
from tablewright.plans.media.reports import (
    GENRE_COUNT_THRESHOLD,
    HOME_COUNTRY,
    PURCHASE_PRIORITY,
    SEARCH_WORD,
)
from tablewright.sources.scratch import scratch_folder
from tablewright.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> reports.Reader:
    return partial(read_table, spark, data_dir)


def catalogue_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the artists, albums and tracks tables."""
    return [read_table(spark, data_dir, name) for name in reports.CATALOGUE]


def media_store_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full media store job in a new catalog database and describe all of its columns."""
    name = f"media_store_{uuid4().hex}"
    location = scratch_folder(spark, "media-store")
    return jobs.run_media_store(spark, data_dir, name, location)


def buyers(
    spark: SparkSession, data_dir: str, priority: str = PURCHASE_PRIORITY
) -> DataFrame:
    """Return customers who made at least one purchase."""
    return reports.buyers(_tables(spark, data_dir), priority)


def non_buyers(
    spark: SparkSession, data_dir: str, priority: str = PURCHASE_PRIORITY
) -> DataFrame:
    """Count the customers who never made a purchase."""
    return reports.non_buyers(_tables(spark, data_dir), priority)


def buyers_by_state(
    spark: SparkSession,
    data_dir: str,
    country: str = HOME_COUNTRY,
    priority: str = PURCHASE_PRIORITY,
) -> DataFrame:
    """Count the buyers in each state of ``country``."""
    return reports.buyers_by_state(_tables(spark, data_dir), country, priority)


def tracks_per_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per album title."""
    albums, tracks = (
        read_table(spark, data_dir, name) for name in ("albums", "tracks")
    )
    return catalogue.tracks_per_album(albums, tracks)


def tracks_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per media type, including unused types."""
    return reports.tracks_per_type(_tables(spark, data_dir))


def title_search(
    spark: SparkSession, data_dir: str, word: str = SEARCH_WORD
) -> DataFrame:
    """Count the albums whose title contains ``word``."""
    return catalogue.albums_with_word(read_table(spark, data_dir, "albums"), word)


def artist_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's playing time in hours."""
    return catalogue.artist_hours(*catalogue_tables(spark, data_dir))


def top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist with the most tracks."""
    return catalogue.top_artist(*catalogue_tables(spark, data_dir))


def multi_genre_artists(
    spark: SparkSession, data_dir: str, more_than: int = GENRE_COUNT_THRESHOLD
) -> DataFrame:
    """Return artists with tracks in more than ``more_than`` known genres."""
    return reports.multi_genre_artists(_tables(spark, data_dir), more_than)
