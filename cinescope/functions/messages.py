"""Decoding and parsing rating-topic messages, and writing JSON message bodies.

A message body is parsed once into a VARIANT, which keeps the JSON type of
every field.  That lets the parser tell a JSON integer from ``"16"``, ``1.0``
or ``1e3`` and from an integer beyond 32 bits, without a Python UDF, and lets
an outgoing message repeat a field exactly as the body held it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinescope.functions.convert import INT32_MAX, INT32_MIN

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_TYPES = INTEGER_TYPES + ("FLOAT", "DOUBLE")

MALFORMED = "malformed"
MISSING_ID = "missing_id"
COLD_START = "cold_start"
SCORED = "scored"
OK = "ok"


def utf8_text(c) -> Column:
    """Bytes decoded as UTF-8, each invalid byte sequence replaced by U+FFFD; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def body(c="value") -> Column:
    """The message body as a VARIANT: NULL for a NULL body, bytes that are not UTF-8, or text that is not one JSON value.

    The parser stops at the end of the first value, so the text is parsed as an array's
    only element and as an object's only field: text after the value breaks one or the other.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    inside = F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit("}")))
    return F.when(F.is_valid_utf8(text) & alone, F.try_variant_get(inside, "$.b", "variant"))


def field(v: Column, name: str) -> Column:
    """Field ``name`` of a JSON object as a VARIANT; SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def has_value(f: Column) -> Column:
    return f.isNotNull() & ~F.is_variant_null(f)


def json_type(f: Column) -> Column:
    return F.schema_of_variant(f)


def is_int32(f: Column) -> Column:
    """True when the field is a JSON integer within 32 signed bits."""
    as_long = F.try_variant_get(f, "$", "bigint")
    return json_type(f).isin(*INTEGER_TYPES) & as_long.between(INT32_MIN, INT32_MAX)


def is_number(f: Column) -> Column:
    t = json_type(f)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def parsed_columns(v: Column) -> dict[str, Column]:
    """Typed columns of a message body, for requests ``{movie, user}`` and events ``{userId, movieId, rating, timestamp}``.

    ``user_id`` is field ``user``, else ``userId``; ``item_id`` is ``movie``,
    else ``movieId``.  ``status`` is ``malformed`` when the body is NULL, not
    UTF-8, not a JSON object, or a present id is not a 32-bit JSON integer;
    else ``missing_id`` when an id is absent or null; else ``ok``.  Ids are
    NULL for a malformed body and when absent; ``rating`` (a finite JSON number) and
    ``event_ts`` (``timestamp``, an integer) are carried when present.  ``v`` is
    the body as a VARIANT column (see ``body``), parsed once per record.
    """
    obj = is_object(v)
    user_f, user_id_f = field(v, "user"), field(v, "userId")
    movie_f, movie_id_f = field(v, "movie"), field(v, "movieId")
    u = F.when(has_value(user_f), user_f).when(has_value(user_id_f), user_id_f)
    m = F.when(has_value(movie_f), movie_f).when(has_value(movie_id_f), movie_id_f)
    bad_id = (u.isNotNull() & ~is_int32(u)) | (m.isNotNull() & ~is_int32(m))
    malformed = ~obj | F.coalesce(bad_id, F.lit(False))
    status = F.when(malformed, MALFORMED).when(u.isNull() | m.isNull(), MISSING_ID).otherwise(OK)
    rating_f, ts_f = field(v, "rating"), field(v, "timestamp")
    number = F.try_variant_get(rating_f, "$", "double")
    shape = (F.when(obj & (user_f.isNotNull() | movie_f.isNotNull()), "request")
             .when(obj & (user_id_f.isNotNull() | movie_id_f.isNotNull()), "event"))
    return {
        "shape": shape,
        "user_id": F.when(~malformed, F.try_variant_get(u, "$", "int")),
        "item_id": F.when(~malformed, F.try_variant_get(m, "$", "int")),
        "rating": F.when(is_number(rating_f) & is_finite(number), number),
        "event_ts": F.when(json_type(ts_f).isin(*INTEGER_TYPES), F.try_variant_get(ts_f, "$", "bigint")),
        "status": status,
    }


def rating_event_columns(v: Column) -> dict[str, Column]:
    """Columns of a rating event, and ``is_event``: a UTF-8 JSON object with 32-bit integer
    ``userId`` and ``movieId``, a finite number ``rating`` and an integer ``timestamp``.
    ``v`` is the body as a VARIANT column."""
    user_f, movie_f = field(v, "userId"), field(v, "movieId")
    rating_f, ts_f = field(v, "rating"), field(v, "timestamp")
    rating = F.try_variant_get(rating_f, "$", "double").cast("float")
    is_event = (is_object(v) & F.coalesce(is_int32(user_f), F.lit(False)) & F.coalesce(is_int32(movie_f), F.lit(False))
                & F.coalesce(is_number(rating_f), F.lit(False)) & F.coalesce(is_finite(rating), F.lit(False))
                & F.coalesce(json_type(ts_f).isin(*INTEGER_TYPES), F.lit(False)))
    return {
        "is_event": F.coalesce(is_event, F.lit(False)),
        "user_id": F.try_variant_get(user_f, "$", "int"),
        "item_id": F.try_variant_get(movie_f, "$", "int"),
        "rating": rating,
        "ts": F.try_variant_get(ts_f, "$", "bigint"),
    }


def scored_message_json(v: Column, prediction="prediction", shape="shape") -> Column:
    """JSON bytes of a scored message: its known fields as the body held them, plus ``prediction``.

    A request carries ``movie, user``; a rating event ``userId, movieId, rating,
    timestamp``.  Other body fields are dropped; an absent field stays absent.
    ``v`` is the body as a VARIANT column.
    """
    request = F.to_json(F.struct(field(v, "movie").alias("movie"), field(v, "user").alias("user"),
                                 F.col(prediction).alias("prediction")))
    event = F.to_json(F.struct(field(v, "userId").alias("userId"), field(v, "movieId").alias("movieId"),
                               field(v, "rating").alias("rating"), field(v, "timestamp").alias("timestamp"),
                               F.col(prediction).alias("prediction")))
    return F.when(F.col(shape) == "request", request).otherwise(event).cast("binary")


def rating_event_json(user="user_id", item="item_id", rating="rating", ts="ts") -> Column:
    """JSON bytes of a rating event ``{userId, movieId, rating, timestamp}``; a NULL timestamp is left out."""
    return F.to_json(F.struct(F.col(user).alias("userId"), F.col(item).alias("movieId"),
                              F.col(rating).alias("rating"), F.col(ts).alias("timestamp"))).cast("binary")


def prediction_json() -> Column:
    """JSON bytes of a stored prediction ``{user, movie, title, prediction}``; a NULL title is left out."""
    return F.to_json(F.struct("user", "movie", "title", "prediction")).cast("binary")
