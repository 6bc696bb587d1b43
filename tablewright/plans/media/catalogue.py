"""Aggregations over the media catalogue.

Albums are grouped by title and artists by name, so those sharing a title or name are combined.
Tracks are pre-aggregated per album to avoid join skew from large albums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import contains_ignoring_case

# Media type names by code.
MEDIA_TYPES = {
    1: "Compressed audio",
    2: "Lossless audio",
    3: "Protected audio",
    4: "Video",
    5: "Surround audio",
    6: "Tape transfer",
}
GENRE_CODES = range(1, 26)

MILLISECONDS_PER_HOUR = 60 * 60 * 1000


def _sum_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum("amount").alias("amount"))


def _sum_per_artist(
    artists: DataFrame, albums: DataFrame, tracks: DataFrame, track_metric: Column
) -> DataFrame:
    """Sum ``track_metric`` as ``amount`` for each ``artist`` name that has tracks."""
    album_totals = _sum_by(tracks.withColumn("amount", track_metric), "album_id")
    artist_totals = _sum_by(album_totals.join(albums, "album_id"), "artist_id")
    return _sum_by(artist_totals.join(artists, "artist_id"), "name").toDF(
        "artist", "amount"
    )


def tracks_per_album(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count tracks per album title, omitting titles with no tracks."""
    track_counts = tracks.groupBy("album_id").agg(F.count("*").alias("amount"))
    return _sum_by(track_counts.join(albums, "album_id"), "title").toDF(
        "title", "no_of_tracks"
    )


def tracks_per_type(media_types: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count tracks per media type, returning zero for unused types."""
    track_counts = tracks.groupBy("media_type_code").count()
    return (
        media_types.join(track_counts, "media_type_code", "left")
        .groupBy("media_type")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("no_of_tracks"))
    )


def albums_with_word(albums: DataFrame, word: str) -> DataFrame:
    """Count albums whose title contains ``word``, ignoring case."""
    matching_albums = albums.filter(contains_ignoring_case("title", word))
    return matching_albums.agg(F.count("*").alias("no_of_albums"))


def artist_hours(artists: DataFrame, albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each artist's playing time in hours to two decimals, using decimal arithmetic."""
    hours = F.col("amount").cast("decimal(20,0)") / MILLISECONDS_PER_HOUR
    artist_durations = _sum_per_artist(artists, albums, tracks, F.col("milliseconds"))
    return artist_durations.select(
        "artist", hours.cast("decimal(18,2)").alias("time_in_hour")
    )


def top_artist(artists: DataFrame, albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the artist with the most tracks, breaking ties by name in ascending order."""
    track_counts = _sum_per_artist(artists, albums, tracks, F.lit(1)).toDF(
        "artist", "no_of_tracks"
    )
    return track_counts.orderBy(F.desc("no_of_tracks"), "artist").limit(1)


def multi_genre_artists(
    artists: DataFrame,
    albums: DataFrame,
    tracks: DataFrame,
    genres: DataFrame,
    more_than: int = 3,
) -> DataFrame:
    """Return artists with tracks in more than ``more_than`` of the given ``genres``."""
    return (
        tracks.join(genres, "genre_code", "left_semi")
        .select("album_id", "genre_code")
        .distinct()
        .join(albums, "album_id")
        .select("artist_id", "genre_code")
        .distinct()
        .join(artists, "artist_id")
        .groupBy(F.col("name").alias("artist"))
        .agg(F.count_distinct("genre_code").alias("no_of_distinct_genres"))
        .filter(F.col("no_of_distinct_genres") > more_than)
    )
