from datetime import date, datetime

import pytest

from starcast.functions.catalogue import genre_labels, release_year
from starcast.functions.sql import create_literal_df
from starcast.functions.statistics import student_t_critical, zero_small_values
from starcast.operators.features import with_calendar_features
from tests.frames import bag, make_df


def test_calendar_features_use_utc_except_local_hour(spark):
    expected = [
        (-1, datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31), 1969, 12, 23, 1),
        (0, datetime(1970, 1, 1), date(1970, 1, 1), 1970, 1, 0, 2),
        (
            946684799,
            datetime(1999, 12, 31, 23, 59, 59),
            date(1999, 12, 31),
            1999,
            12,
            23,
            1,
        ),
        (1593561600, datetime(2020, 7, 1), date(2020, 7, 1), 2020, 7, 0, 3),
        (2147483648, datetime(2038, 1, 19, 3, 14, 8), date(2038, 1, 19), 2038, 1, 3, 5),
    ]
    timestamps_df = make_df(spark, [row[:1] for row in expected], "ts bigint")
    assert (
        sorted(bag(with_calendar_features(timestamps_df, "Europe/Athens"))) == expected
    )


def test_release_year_is_extracted_by_position(spark):
    expected = {
        "Alpha: Part II (1995)": 1995,
        "Alpha (1995-1997)": 1997,
        "Room 12345": 1234,
        "2005🎬": 2005,
        "Alpha (1995) ": None,
        "Alpha (199?)": None,
        "Alpha (+199)": None,
        "Alpha （２０２２）": None,
        "1995": None,
        "": None,
        None: None,
    }
    titles_df = make_df(spark, [(title,) for title in expected], "title string")
    assert dict(titles_df.select("title", release_year("title")).collect()) == expected


def test_genre_labels_are_distinct_trimmed_and_not_empty(spark):
    expected = {
        "A|B": ["A", "B"],
        " A |A||a|": ["A", "a"],
        " | ": [],
        "": [],
        None: None,
    }
    genres_df = make_df(spark, [(genres,) for genres in expected], "genres string")
    assert (
        dict(genres_df.select("genres", genre_labels("genres")).collect()) == expected
    )


def test_literals_round_trip_through_sql(spark):
    values = {
        "text": "it's a \\n 🎬",
        "fraction": 0.1 + 0.2,
        "tiny": -5e-324,
        "large": 2**62,
        "nothing": None,
    }
    assert create_literal_df(spark, [values]).first().asDict() == values


def test_only_values_below_tolerance_are_zeroed(spark):
    values_df = make_df(spark, [(-1e-12,), (2e-9,), (None,)], "x double")
    assert [str(x) for (x,) in zero_small_values(values_df, "x").collect()] == [
        "0.0",
        "2e-09",
        "None",
    ]


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [
        (1, 12.7062047362),
        (2, 4.3026527297),
        (3, 3.1824463053),
        (10, 2.2281388520),
        (100, 1.9839715185),
        (1000, 1.9623390808),
    ],
)
def test_student_t_critical_matches_published_tables(degrees, expected):
    assert student_t_critical(0.95, degrees) == pytest.approx(expected, abs=1e-9)


def test_student_t_critical_is_smooth_across_method_boundary():
    t_498, t_499, t_500, t_501 = (
        student_t_critical(0.95, degrees) for degrees in range(498, 502)
    )
    assert t_498 - 3 * t_499 + 3 * t_500 - t_501 == pytest.approx(0, abs=1e-9)
