"""Cleaning raw rating and catalogue text into the typed training table.

The order of the steps matters and is fixed: drop whole-row copies, drop rows
lacking required fields, join titles on the raw movie id text, convert, and
drop rows whose required values did not convert.  Comparisons up to the join
are on raw text, so ``4`` and ``4.0`` are different rows and ``010`` does not
match ``10``.  A movie id listed under k catalogue rows yields k joined rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinescope.functions.convert import to_epoch_seconds, to_int32, to_rating
from cinescope.operators.joins import bounded_join
from cinescope.sources.tables import require_columns

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")
RATING_REQUIRED = ("userId", "movieId", "rating")
CATALOGUE_COLUMNS = ("movieId", "title", "genres")
CATALOGUE_REQUIRED = ("movieId", "title")
CLEAN_COLUMNS = ("user_id", "item_id", "rating", "ts", "title")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL)."""
    return with_equal_rows(df).dropDuplicates()


def with_equal_rows(df: DataFrame) -> DataFrame:
    """The rows dealt so that equal ones share a partition.

    Aggregates over whole rows then hold a shuffle partition's rows, not all those of
    a file split, which are many more when the file is well compressed and few are equal.
    """
    return df.repartition(*df.columns)


def drop_null_ratings(raw: DataFrame) -> DataFrame:
    """Keep raw ratings with user, movie and rating present; a NULL timestamp is allowed."""
    require_columns(raw, RATING_REQUIRED, "rating file")
    return raw.dropna(how="any", subset=list(RATING_REQUIRED))


def drop_null_movies(raw: DataFrame) -> DataFrame:
    """Keep catalogue rows with movie id and title present; blank titles are not NULL and stay."""
    require_columns(raw, CATALOGUE_REQUIRED, "catalogue file")
    return raw.dropna(how="any", subset=list(CATALOGUE_REQUIRED))


def clean_catalogue(movie_rows: DataFrame) -> DataFrame:
    """Catalogue after whole-row de-duplication and the null drop, raw text kept."""
    return drop_null_movies(dedup_rows(movie_rows))


def catalogue_titles(movie_rows: DataFrame) -> DataFrame:
    """``item_id INT, title`` of the clean catalogue, keyed on the movie id read as an integer.

    Rows whose id does not read as an integer have no key and are left out;
    rows that read to the same integer all stay, so a join multiplies.
    """
    cat = clean_catalogue(movie_rows)
    return (cat.select(to_int32("movieId").alias("item_id"), "title")
            .where(F.col("item_id").isNotNull()))


def valid_ratings(rating_rows: DataFrame) -> DataFrame:
    """Raw ratings that reach the title join: de-duplicated and with required fields present."""
    require_columns(rating_rows, RATING_COLUMNS, "rating file")
    return drop_null_ratings(dedup_rows(rating_rows.select(*RATING_COLUMNS)))


def enrich_ratings(ratings: DataFrame, catalogue: DataFrame, probe: DataFrame | None = None) -> DataFrame:
    """Left-join catalogue titles to raw ratings on exact movie id text; unlisted movies keep a NULL title.

    ``probe``, a cheap source of the ratings' movie id texts, is where hot
    movies are looked for if the catalogue is too large to broadcast.
    """
    titles = catalogue.select("movieId", "title")
    return bounded_join(ratings, titles, "movieId", "left", probe=probe).select(*RATING_COLUMNS, "title")


def converted(df: DataFrame) -> list:
    """Typed, renamed columns of raw rating text (title passed through)."""
    return [to_int32("userId").alias("user_id"), to_int32("movieId").alias("item_id"),
            to_rating("rating").alias("rating"), to_epoch_seconds("timestamp").alias("ts"),
            F.col("title")]


def cast_ratings(enriched: DataFrame) -> DataFrame:
    """Convert every enriched row; text that does not convert becomes NULL and no row is dropped."""
    return enriched.select(*converted(enriched))


def usable(df: DataFrame) -> DataFrame:
    """Raw rows whose user id, movie id and rating all convert."""
    return df.where(to_int32("userId").isNotNull() & to_int32("movieId").isNotNull()
                    & to_rating("rating").isNotNull())


def rated_ids(rating_rows: DataFrame) -> DataFrame:
    """``user_id, item_id`` of every usable raw rating: the ids of the clean ratings, copies included.

    Jobs that only need distinct ids read two short columns this way, without removing
    copies of whole rows or joining titles.
    """
    return usable(drop_null_ratings(rating_rows)).select(to_int32("userId").alias("user_id"), to_int32("movieId").alias("item_id"))


def prepare_training_table(rating_rows: DataFrame, movie_rows: DataFrame) -> DataFrame:
    """Clean ratings ``user_id, item_id, rating, ts, title``: one row per surviving joined row.

    Rows that would fail conversion are dropped before the join rather than
    after it; the conversion looks at one row only, so the result is the same
    and the join moves fewer rows.
    """
    require_columns(movie_rows, CATALOGUE_REQUIRED, "catalogue file")
    ratings = usable(valid_ratings(rating_rows))
    return cast_ratings(enrich_ratings(ratings, clean_catalogue(movie_rows), rating_rows.select("movieId")))


def rating_values(rating_rows: DataFrame, movie_rows: DataFrame) -> DataFrame:
    """``user_id, item_id, rating`` of the clean ratings, row for row.

    Without titles, the catalogue matters only for movies that it lists more than once, each of which
    multiplies its ratings.  These are few, so the ratings are not moved to meet the whole catalogue.
    """
    require_columns(movie_rows, CATALOGUE_REQUIRED, "catalogue file")
    listed = clean_catalogue(movie_rows).groupBy("movieId").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    repeated = listed.select("movieId", F.explode(F.sequence(F.lit(1).cast("long"), "_rows")).alias("_row"))
    ratings = bounded_join(usable(valid_ratings(rating_rows)), repeated, "movieId", "left", probe=rating_rows.select("movieId"))
    return ratings.select(to_int32("userId").alias("user_id"), to_int32("movieId").alias("item_id"), to_rating("rating").alias("rating"))


def of_users(rating_rows: DataFrame, users: DataFrame) -> DataFrame:
    """Raw ratings of the users in ``users`` (distinct ``user_id``), copies included."""
    keyed = rating_rows.select(*RATING_COLUMNS, to_int32("userId").alias("user_id"))
    return bounded_join(keyed, users, "user_id", probe=keyed.select("user_id")).select(*RATING_COLUMNS)


def with_raw_key(rating_rows: DataFrame, movie_rows: DataFrame) -> DataFrame:
    """Clean ratings plus the raw text they came from and its catalogue genres, which identify each clean row uniquely."""
    ratings = usable(valid_ratings(rating_rows))
    listed = clean_catalogue(movie_rows).select("movieId", "title", "genres")
    enriched = bounded_join(ratings, listed, "movieId", "left", probe=rating_rows.select("movieId"))
    return enriched.select(*converted(enriched), *[F.col(c).alias(f"raw_{c}") for c in RATING_COLUMNS], "genres")


# Copies of one raw row are re-expanded in chunks of this many rows.
COPY_CHUNK = 100_000


def expand_copies(counted: DataFrame, columns, count: str = "count", chunk: int = COPY_CHUNK) -> DataFrame:
    """``count - 1`` rows of ``columns`` for each counted row, spread over tasks.

    A row repeated millions of times is first split into chunks, the chunks
    are shuffled across tasks, and only then does each chunk become rows, so
    no single task writes a hot row's copies alone.
    """
    extra = F.col(count) - 1
    chunks = (counted.where(extra > 0)
              .select(*columns, extra.alias("_extra"),
                      F.explode(F.sequence(F.lit(0), F.floor((extra - 1) / chunk).cast("long"))).alias("_chunk")))
    sized = chunks.select(*columns, F.least(F.lit(chunk).cast("long"), F.col("_extra") - F.col("_chunk") * chunk)
                          .alias("_size"), "_chunk")
    spread = sized.repartition(*[F.col(c) for c in columns], F.col("_chunk"))
    return spread.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))).alias("_n")).drop("_n")


def rating_rejects(rating_rows: DataFrame) -> DataFrame:
    """Raw rating rows that cleaning removes, each with the first reason it fails.

    Of c equal raw rows, c - 1 are ``copy``; a remaining row lacking user,
    movie or rating is ``missing``; one whose user id, movie id or rating does
    not convert is ``invalid``.  Equal rows are counted where they meet,
    and the copies are re-expanded from the count in chunks.
    """
    require_columns(rating_rows, RATING_COLUMNS, "rating file")
    counted = with_equal_rows(rating_rows.select(*RATING_COLUMNS)).groupBy(*RATING_COLUMNS).count()
    copies = expand_copies(counted, RATING_COLUMNS).select(*RATING_COLUMNS, F.lit("copy").alias("reason"))
    missing = F.col("userId").isNull() | F.col("movieId").isNull() | F.col("rating").isNull()
    invalid = to_int32("userId").isNull() | to_int32("movieId").isNull() | to_rating("rating").isNull()
    first = (counted.select(*RATING_COLUMNS,
                            F.when(missing, "missing").when(invalid, "invalid").alias("reason"))
             .where(F.col("reason").isNotNull()))
    return copies.unionByName(first)


def raw_rating_profile(rating_rows: DataFrame) -> DataFrame:
    """Per raw column: NULL count, count of present values that do not convert, distinct present texts.

    Equal texts are counted column by column, so a task holds one column's texts at a time.
    """
    missing = [c for c in RATING_COLUMNS if c not in rating_rows.columns]
    if missing:
        raise ValueError(f"rating file lacks column(s) {missing}; profile needs {list(RATING_COLUMNS)}")
    checks = {"userId": to_int32("userId"), "movieId": to_int32("movieId"),
              "rating": to_rating("rating"), "timestamp": to_epoch_seconds("timestamp")}
    profiles = []
    for c in RATING_COLUMNS:
        texts = rating_rows.groupBy(F.col(c)).agg(F.count(F.lit(1)).alias("_rows"))
        absent, bad = F.col(c).isNull(), F.col(c).isNotNull() & checks[c].isNull()
        profiles.append(texts.agg(*(F.coalesce(F.sum(F.when(which, F.col("_rows"))), F.lit(0)).cast("bigint").alias(name)
                                    for name, which in (("n_null", absent), ("n_invalid", bad))), F.count(c).alias("n_distinct"))
                        .select(F.lit(c).alias("column_name"), "n_null", "n_invalid", "n_distinct"))
    return reduce(DataFrame.union, profiles)


def catalogue_conflicts(movie_rows: DataFrame) -> DataFrame:
    """Movie id texts listed on two or more clean catalogue rows, with the distinct titles they carry."""
    cat = clean_catalogue(movie_rows)
    counts = cat.groupBy("movieId").agg(F.count("*").alias("n_rows")).where(F.col("n_rows") >= 2)
    titles = (cat.select("movieId", "title").distinct()
              .join(counts.select("movieId"), "movieId", "left_semi")
              .groupBy("movieId").agg(F.array_sort(F.collect_list("title")).alias("titles")))
    return counts.join(titles, "movieId").select("movieId", "n_rows", "titles")


def id_probe(rating_rows: DataFrame) -> DataFrame:
    """``user_id, item_id`` read straight from the raw rating scan: a cheap source of the id
    values of clean ratings, for finding hot keys without recomputing the cleaning."""
    return rating_rows.select(to_int32("userId").alias("user_id"), to_int32("movieId").alias("item_id"))
