"""Ad-hoc views of the media catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.comembership import tiled_pairs
from tablewright.plans.media.catalogue import GENRE_CODES
from tablewright.plans.media.queries import catalogue_tables
from tablewright.plans.media.reports import media_types
from tablewright.sources.tables import read_table

MILLISECONDS_PER_MINUTE = 60 * 1000


def albums_like(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "%symphony%",
    exclude_pattern: str = "symphony%",
) -> DataFrame:
    """Return albums whose title matches ``pattern`` but not ``exclude_pattern``, using ILIKE."""
    title = F.col("title")
    albums = read_table(spark, data_dir, "albums")
    return albums.filter(title.ilike(pattern) & ~title.ilike(exclude_pattern))


def track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tracks to their album title, artist and media type, dropping unmatched tracks."""
    artists, albums, tracks = catalogue_tables(spark, data_dir)
    return (
        tracks.join(albums.join(artists, "artist_id"), "album_id")
        .join(media_types(spark), "media_type_code")
        .select("track_id", "title", F.col("name").alias("artist"), "media_type")
    )


def artists_with_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with at least one album."""
    artist_ids = read_table(spark, data_dir, "albums").select("artist_id").distinct()
    return read_table(spark, data_dir, "artists").join(
        artist_ids, "artist_id", "left_semi"
    )


def albums_without_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums with no tracks."""
    track_album_ids = (
        read_table(spark, data_dir, "tracks").select("album_id").distinct()
    )
    return read_table(spark, data_dir, "albums").join(
        track_album_ids, "album_id", "left_anti"
    )


def albums_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count albums per artist, returning zero for artists with none."""
    albums = read_table(spark, data_dir, "albums")
    album_counts = albums.groupBy("artist_id").agg(F.count("*").alias("num_albums"))
    artists = read_table(spark, data_dir, "artists")
    return artists.join(album_counts, "artist_id", "left").fillna(0, ["num_albums"])


def playing_time_by_genre_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track count, total duration and mean duration by genre and media type."""
    return (
        read_table(spark, data_dir, "tracks")
        .groupBy("genre_code", "media_type_code")
        .agg(
            F.count("*").alias("num_tracks"),
            F.sum("milliseconds").alias("total_milliseconds"),
            F.avg("milliseconds").alias("mean_milliseconds"),
        )
    )


def box_sets(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Return albums with more than ``threshold`` tracks."""
    tracks = read_table(spark, data_dir, "tracks").filter("album_id IS NOT NULL")
    track_counts = tracks.groupBy("album_id").agg(F.count("*").alias("num_tracks"))
    return track_counts.filter(F.col("num_tracks") > threshold)


def track_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes per track, rounded half-up to two decimals and half-even to an integer."""
    minutes = F.col("milliseconds").cast("decimal(20,0)") / MILLISECONDS_PER_MINUTE
    return read_table(spark, data_dir, "tracks").select(
        "track_id",
        F.round(minutes, 2).cast("decimal(18,2)").alias("minutes"),
        F.bround(minutes).cast("long").alias("whole_minutes"),
    )


def discs_per_album(
    spark: SparkSession, data_dir: str, disc_minutes: int = 74
) -> DataFrame:
    """Return the minimum number of discs needed for each album's playing time."""
    num_discs = F.ceil(F.sum("milliseconds") / (disc_minutes * MILLISECONDS_PER_MINUTE))
    return (
        read_table(spark, data_dir, "tracks")
        .groupBy("album_id")
        .agg(num_discs.alias("num_discs"))
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count albums containing each pair of known genres. ``GENRE_CODES`` bounds the pair count."""
    tracks = read_table(spark, data_dir, "tracks").filter("album_id IS NOT NULL")
    valid_tracks = tracks.filter(F.col("genre_code").isin(*GENRE_CODES))
    album_genres = (
        valid_tracks.select("album_id", "genre_code").toDF("group", "member").distinct()
    )
    pairs = tiled_pairs(album_genres).toDF("genre_code", "other_code")
    return pairs.groupBy("genre_code", "other_code").agg(
        F.count("*").alias("num_albums")
    )
