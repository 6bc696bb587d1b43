from decimal import Decimal

import pytest

from tablewright.plans.media import catalogue, customers
from tests.comparison import assert_rows


@pytest.fixture
def tables(table):
    """Build tables with duplicate and null artist names, and an album with no artist."""
    artists_df = table(
        [(1, "Duo"), (2, "Duo"), (3, None), (4, "Idle")], "artist_id long, name string"
    )
    albums = [(10, "Hits", 1), (20, "Hits", 2), (30, None, 3), (40, "Lost", None)]
    tracks = [
        (10, 1, 9000),
        (20, 2, 9000),
        (30, 1, None),
        (30, 99, None),
        *[(40, 3, 1)] * 3,
    ]
    return (
        artists_df,
        table(albums, "album_id long, title string, artist_id long"),
        table(
            [*tracks, (None, 1, 1)], "album_id long, genre_code long, milliseconds long"
        ),
    )


def test_tracks_per_album_groups_by_title(tables):
    assert_rows(
        catalogue.tracks_per_album(*tables[1:]), [("Hits", 2), (None, 2), ("Lost", 3)]
    )


def test_artist_hours_rounds_half_up_after_summing(tables):
    assert_rows(
        catalogue.artist_hours(*tables), [("Duo", Decimal("0.01")), (None, None)]
    )


def test_top_artist_breaks_ties_with_null_name_first(tables):
    assert_rows(catalogue.top_artist(*tables), [(None, 2)])


def test_multi_genre_artists_ignores_unknown_genres(tables, table):
    genres_df = table([(1,), (2,)], "genre_code long")
    assert_rows(
        catalogue.multi_genre_artists(*tables, genres_df, more_than=1), [("Duo", 2)]
    )


def test_purchase_with_null_customer_key_does_not_exclude_non_buyers(table):
    customers_df = table([(1,), (2,)], "c_custkey long")
    purchases_df = table([(1,), (1,), (None,), (7,)], "o_custkey long")
    assert_rows(customers.buyers(customers_df, purchases_df), [(1,)])
    assert_rows(customers.non_buyers(customers_df, purchases_df), [(2,)])
