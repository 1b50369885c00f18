"""Cleaning rules on small hand-written CSV files, read with the library's CSV reader."""

from __future__ import annotations

import os

from cinescope.operators import cleaning, popularity

RATINGS_CSV = """userId,movieId,rating,timestamp
1,10,4.0,1000
1,10,4.0,1000
1,10,4,1000
1,20,3.5,
2,10,5.0,2005-04-02 23:53:47
2,99,2.0,1003
,10,3.0,1004
3,20,,1005
3,20,abc,1006
3,010,1.0,1007
"""

MOVIES_CSV = '''movieId,title
10,"Harbour, The (1995)"
10,"Harbour, The (1995)"
20,"Say ""Hi"", Zoé (2001)"
30,
'''


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_missing_required_column_is_reported(spark):
    raw = spark.createDataFrame([("1", "2", "3")], "userId string, movieId string, rating string")
    movies = spark.createDataFrame([("1", "t")], "movieId string, title string")
    try:
        cleaning.prepare_training_table(raw, movies)
    except ValueError as err:
        assert "timestamp" in str(err)
    else:
        raise AssertionError("a rating file without timestamp must be rejected")


def test_conversions_follow_the_text_rules(spark):
    rows = [(" 12 ", "4.0", "1000"), ("12.0", " 3.5", "2005-04-02 23:53:47"), ("3000000000", "NaN", "99999999999"),
            ("010", "Infinity", " 7 "), ("-5", "3,5", "+8"), ("+7", "4.5.1", "x"), ("abc", "4.5f", None),
            ("1", "1e3", "1"), ("1", "-1.0", "1"), ("1", "7.5", "1"), ("1", ".5", "1")]
    df = spark.createDataFrame(rows, "userId string, rating string, timestamp string")
    from cinescope.functions.convert import to_epoch_seconds, to_int32, to_rating
    got = df.select(to_int32("userId").alias("u"), to_rating("rating").alias("r"),
                    to_epoch_seconds("timestamp").alias("t")).collect()
    assert [r.u for r in got] == [12, None, None, 10, -5, 7, None, 1, 1, 1, 1]
    assert [r.r for r in got] == [4.0, 3.5, None, None, None, None, None, None, -1.0, 7.5, 0.5]
    assert [r.t for r in got] == [1000, None, 99999999999, 7, 8, None, None, 1, 1, 1, 1]


def test_copies_expand_to_count_minus_one_in_chunks(spark):
    counted = spark.createDataFrame([("a", 1), ("b", 2), ("c", 7), ("d", 250)], "k string, count bigint")
    rows = cleaning.expand_copies(counted, ["k"], chunk=3).collect()
    from collections import Counter
    assert Counter(r.k for r in rows) == {"b": 1, "c": 6, "d": 249}


def test_genres_count_movies_and_ratings(spark):
    # Made-up clean ratings; movie 3 has two genres and one rating, movie 4 has none.
    clean = spark.createDataFrame([(1, 1, 4.0), (2, 1, 2.0), (1, 3, 5.0)], "user_id int, item_id int, rating float")
    movies = spark.createDataFrame([("1", "a", "Drama"), ("1", "a", "Drama"), ("3", "b", "Drama|War"), ("4", "c", "War|War"), (None, "d", "War")],
                                   "movieId string, title string, genres string")
    got = sorted(map(tuple, popularity.genre_popularity(clean, popularity.movie_genres(movies)).collect()))
    assert got == [("Drama", 2, 3, 11 / 3), ("War", 2, 1, 5.0)]


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_whole_rows_are_compared_only_after_they_are_dealt(spark, capsys):
    rows = spark.createDataFrame([("1", "2", "3", "4"), ("1", "2", "3", "5")] * 2, list(cleaning.RATING_COLUMNS))
    for df in (cleaning.dedup_rows(rows), cleaning.with_equal_rows(rows).groupBy(*rows.columns).count()):
        assert df.count() == 2
        above, below = _plan(df, capsys).split("Exchange")
        assert "Aggregate" in above and "Aggregate" not in below
    assert cleaning.rating_rejects(rows).count() == 2
    assert "Aggregate" not in _plan(cleaning.rating_rejects(rows), capsys).rsplit("Exchange", 1)[1]
