"""SQL text fragments shared by the reference SQL of the jobs (DuckDB dialect).

They restate the conversion rules of ``cinescope.functions.convert`` in SQL:
integer and decimal text with surrounding white space allowed.
"""

WS = r"[ \t\n\r\f\v]*"


def int64_of(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^{WS}([+-]?[0-9]+){WS}$', 1) AS BIGINT)"


def int32_of(expr: str) -> str:
    v = int64_of(expr)
    return f"(CASE WHEN {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END)"


def rating_of(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^{WS}([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)){WS}$', 1) AS FLOAT)"


# Catalogue after whole-row de-duplication and the null drop.
CLEAN_CATALOGUE_CTE = """clean_catalogue AS (
  SELECT movieId, title, genres FROM (SELECT DISTINCT movieId, title, genres FROM movie_rows)
  WHERE movieId IS NOT NULL AND title IS NOT NULL)"""

# Raw ratings that reach the title join.
VALID_RATINGS_CTE = """valid_ratings AS (
  SELECT * FROM (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM rating_rows)
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL)"""

ENRICHED_CTE = """enriched AS (
  SELECT v.userId, v.movieId, v.rating, v."timestamp", c.title
  FROM valid_ratings v LEFT JOIN (SELECT movieId, title FROM clean_catalogue) c ON v.movieId = c.movieId)"""

CLEAN_RATINGS_CTE = f"""{CLEAN_CATALOGUE_CTE},
{VALID_RATINGS_CTE},
{ENRICHED_CTE},
clean AS (
  SELECT * FROM (
    SELECT {int32_of('userId')} AS user_id, {int32_of('movieId')} AS item_id,
           {rating_of('rating')} AS rating, {int64_of('"timestamp"')} AS ts, title
    FROM enriched)
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)"""

# Catalogue titles keyed on the movie id read as an integer (needs clean_catalogue).
TITLES_CTE = f"""titles AS (
  SELECT {int32_of('movieId')} AS item_id, title FROM clean_catalogue WHERE {int32_of('movieId')} IS NOT NULL)"""

POPULARITY_CTE = """popularity AS (SELECT item_id, CAST(count(*) AS BIGINT) AS n_ratings FROM clean GROUP BY item_id),
top_popular AS (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank, item_id, n_ratings
  FROM popularity ORDER BY n_ratings DESC, item_id LIMIT 100)"""

# Popular candidates that have movie factors (needs top_popular).
CANDIDATES_CTE = """cands AS (
  SELECT t.item_id, m.features FROM top_popular t JOIN movie_factors m ON m.id = t.item_id)"""


def dot_of(u: str, v: str) -> str:
    return f"CAST(list_dot_product({u}, {v}) AS FLOAT)"
