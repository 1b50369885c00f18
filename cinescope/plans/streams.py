"""Streaming jobs over the rating topic.

Each job reads ``topic_records`` as a stream, runs until the available records
are processed (or, given a processing-time trigger, until stopped) and returns
its sink read back.  Passing the same ``root`` again resumes from the
checkpoint there: records already committed are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.functions.messages import SCORED, utf8_text
from cinescope.operators import recommend
from cinescope.operators.cleaning import rated_ids
from cinescope.operators.joins import spread
from cinescope.operators.popularity import top_popular
from cinescope.operators.runs import latest_unseen, rating_outcomes
from cinescope.operators.scoring import FactorModel
from cinescope.plans.preparation import item_popularity
from cinescope.plans.serving import factor_model, popular_candidates
from cinescope.session import materialize, run_dir
from cinescope.streaming import events as ev
from cinescope.streaming.progress import PROGRESS_SCHEMA, read_up_to
from cinescope.streaming.redeliveries import HISTORY_SCHEMA, redelivery_handler, undecided
from cinescope.streaming.scoring import SCORED_COLUMNS, score_records, scored_messages_out
from cinescope.streaming.sinks import BatchTable, await_done, run_batches, start_append
from cinescope.streaming.topic import TOPIC_COLUMNS, TOPIC_SCHEMA, read_topic, read_topic_stream
from cinescope.sources.tables import RATING_ROWS, SCORE_RUNS, TOPIC_RECORDS, read_table, table_path

# Above every micro-batch's number.
NO_BATCH = 1 << 62


def utc_hour(ts: str):
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_day(ts: str):
    """UTC calendar day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def _topic(spark: SparkSession, tables_dir: str, kafka: dict | None = None) -> DataFrame:
    return read_topic_stream(spark, None if kafka else table_path(tables_dir, TOPIC_RECORDS), kafka)


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or run_dir(spark, job)


def stream_console_echo(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None,
                        fmt: str = "parquet", kafka: dict | None = None) -> DataFrame:
    """Append each record's identity and UTF-8 decoded key and value to a file sink as it arrives.

    ``fmt`` is a file format (``parquet``, ``json``, ``orc``); for a console
    echo, pass the same decoded stream to ``start_append`` with ``fmt='console'``.
    """
    if fmt not in ("parquet", "json", "orc"):
        raise ValueError(f"stream_console_echo writes files; {fmt!r} is not a file format it reads back")
    root = _root(spark, "echo", root)
    decoded = _topic(spark, tables_dir, kafka).select("topic", "partition", "offset", utf8_text("key").alias("key_text"),
                                               utf8_text("value").alias("value_text"))
    await_done(start_append(decoded, f"{root}/echo", f"{root}/checkpoint", fmt=fmt, trigger=trigger))
    return spark.read.format(fmt).schema(decoded.schema).load(f"{root}/echo")


def stream_score_requests(spark: SparkSession, tables_dir: str, root: str | None = None,
                          trigger: dict | None = None, kafka: dict | None = None) -> DataFrame:
    """Score every message with the saved model; rejects are tagged and written to the same sink."""
    root = _root(spark, "stream-scores", root)
    with factor_model(spark, tables_dir).kept() as model:
        scored = score_records(_topic(spark, tables_dir, kafka), model).select(*SCORED_COLUMNS)
        await_done(start_append(scored, f"{root}/scores", f"{root}/checkpoint", trigger=trigger))
    return spark.read.parquet(f"{root}/scores")


def stream_publish_scores(spark: SparkSession, tables_dir: str, root: str | None = None,
                          trigger: dict | None = None, kafka_out: dict | None = None,
                          kafka: dict | None = None) -> DataFrame:
    """Publish each scored message as JSON with its known input fields and prediction.

    With ``kafka_out`` (``kafka.bootstrap.servers`` and ``topic``) messages go to
    a topic, at least once; otherwise to Parquet files, exactly once.
    """
    root = _root(spark, "publish-scores", root)
    with factor_model(spark, tables_dir).kept() as model:
        out = scored_messages_out(_topic(spark, tables_dir, kafka), model)
        if kafka_out:
            await_done(start_append(out.select("value"), "", f"{root}/checkpoint", fmt="kafka", trigger=trigger,
                                    options=kafka_out))
            return spark.createDataFrame([], "topic string, partition int, offset bigint, value binary")
        await_done(start_append(out, f"{root}/messages", f"{root}/checkpoint", trigger=trigger))
    return spark.read.parquet(f"{root}/messages")


def _land(spark: SparkSession, tables_dir: str, root: str, trigger: dict | None, late: BatchTable | None = None,
          windows: BatchTable | None = None, kafka: dict | None = None, partitions: int = 0) -> tuple[DataFrame, BatchTable]:
    """Land the available events; all landed rows, and how far each partition was read."""
    landed, progress = BatchTable(f"{root}/landed"), BatchTable(f"{root}/progress")
    handler = ev.landing_handler(landed, progress, late, windows, partitions)
    await_done(run_batches(_topic(spark, tables_dir, kafka), f"{root}/checkpoint", handler, trigger))
    return landed.read_all(spark, ev.LANDED_SCHEMA), progress


def land_rating_events(spark: SparkSession, tables_dir: str, root: str | None = None,
                       trigger: dict | None = None, kafka: dict | None = None) -> DataFrame:
    """Append valid rating events to the landed ratings table, once each across redeliveries and restarts."""
    landed, _ = _land(spark, tables_dir, _root(spark, "landed-events", root), trigger, kafka=kafka)
    return ev.current_events(landed)


def update_popularity(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None,
                      kafka: dict | None = None, n: int = 100) -> DataFrame:
    """``item_id, n_ratings, n_new, was_candidate, candidate``: the movies' rating counts kept current from the stream.

    The counts are stored below ``root``, first those of the clean ratings.  Each micro-batch adds its new events to the counts
    stored before it, so ratings counted once are not read again.  ``candidate`` marks the n most-rated movies now, ``was_candidate`` those
    before the stream.
    """
    root = _root(spark, "popularity", root)
    counts, landed, schema = BatchTable(f"{root}/counts"), BatchTable(f"{root}/landed"), "item_id int, n_before bigint, n_new bigint"
    if counts.latest_before(spark, 0, schema) is None:
        start = item_popularity(spark, tables_dir).select("item_id", F.col("n_ratings").alias("n_before"), F.lit(0).cast("bigint").alias("n_new"))
        counts.write(start, -1)
    land = ev.landing_handler(landed, BatchTable(f"{root}/progress"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_id)
        new = batch.sparkSession.read.schema(ev.LANDED_SCHEMA).parquet(landed.folder(batch_id))
        counts.write(ev.counted_events(counts.latest_before(batch.sparkSession, batch_id, schema), new), batch_id)

    await_done(run_batches(_topic(spark, tables_dir, kafka), f"{root}/checkpoint", handle, trigger))
    now = counts.latest_before(spark, NO_BATCH, schema).withColumn("n_ratings", F.col("n_before") + F.col("n_new"))
    before = top_popular(now.where("n_before > 0").select("item_id", F.col("n_before").alias("n_ratings")), n)
    marks = [top.select("item_id", F.lit(True).alias(name)) for top, name in ((before, "was_candidate"), (top_popular(now, n), "candidate"))]
    marked = now.join(F.broadcast(marks[0]), "item_id", "left").join(F.broadcast(marks[1]), "item_id", "left")
    return marked.select("item_id", "n_ratings", "n_new", *(F.coalesce(name, F.lit(False)).alias(name) for name in ("was_candidate", "candidate")))


def unseen_recommendations(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None,
                           kafka: dict | None = None, out_path: str | None = None) -> DataFrame:
    """``user_id, item_id, title, prediction, run_ts, rank``: each user's latest stored run without the movies they have rated.

    Ratings are the clean ones and those landed from the stream.  The shelves are written as a table, replacing an earlier one at ``out_path``.
    """
    events = land_rating_events(spark, tables_dir, root, trigger, kafka).select("user_id", "item_id")
    rated = rated_ids(read_table(spark, tables_dir, RATING_ROWS)).union(events)
    shelves = latest_unseen(read_table(spark, tables_dir, SCORE_RUNS), rated)
    return materialize(shelves, out_path or f"{run_dir(spark, 'shelves')}/shelves", sort_by=["user_id", "rank"])


def recommendation_outcomes(spark: SparkSession, tables_dir: str, root: str | None = None,
                            trigger: dict | None = None, kafka: dict | None = None) -> DataFrame:
    """What the user's latest stored run before each landed rating had predicted for that movie."""
    events = land_rating_events(spark, tables_dir, root, trigger, kafka)
    return rating_outcomes(events, read_table(spark, tables_dir, SCORE_RUNS))


def _partitions(spark: SparkSession, tables_dir: str, kafka: dict | None, given: int | None) -> int:
    """How many partitions the topic has: as given, or as found in files of records; 0 if unknown."""
    if given is not None or kafka is not None:
        return given or 0
    return read_topic(spark, f"{table_path(tables_dir, TOPIC_RECORDS)}*").select("topic", "partition").distinct().count()


def stream_popularity_windows(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None,
                              kafka: dict | None = None, partitions: int | None = None) -> DataFrame:
    """``window_start, item_id, n_events, mean_rating`` per UTC hour of event time, late events excluded.

    Final windows come from the sink, where each was written once; the rest are counted as they stand.
    Events dated beyond the year 9999 share a NULL window.  Windows are final only once each of the topic's
    ``partitions`` has been read; give their number for Kafka and wherever some may still be without files.
    """
    partitions = _partitions(spark, tables_dir, kafka, partitions)
    root = _root(spark, "event-windows", root)
    windows = BatchTable(f"{root}/windows")
    landed, progress = _land(spark, tables_dir, root, trigger, windows=windows, kafka=kafka, partitions=partitions)
    newest = progress.latest_before(spark, NO_BATCH, PROGRESS_SCHEMA)
    all_read = None if newest is None else read_up_to(newest, partitions)
    if all_read is None:
        return ev.open_windows(landed, None)
    return ev.last_counts(windows.read_all(spark, ev.WINDOWS_SCHEMA)).unionByName(ev.open_windows(landed, all_read))


def stream_late_events(spark: SparkSession, tables_dir: str, root: str | None = None,
                       trigger: dict | None = None, kafka: dict | None = None) -> DataFrame:
    """Events that arrived more than an hour after their window closed.

    Each micro-batch sets its late events aside in a table of their own.  The result leaves
    out those of which an earlier copy, in time, arrived after them.
    """
    root = _root(spark, "late-events", root)
    landed, _ = _land(spark, tables_dir, root, trigger, late=BatchTable(f"{root}/late"), kafka=kafka)
    return ev.late_rows(ev.current_events(landed))


def stream_dedup_redeliveries(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None,
                              kafka: dict | None = None, partitions: int | None = None) -> DataFrame:
    """Records that do not repeat an equal (key, value) record of the hour before, all columns unchanged.

    Nothing is decided before each of the topic's ``partitions`` has been read; give their number for
    Kafka and wherever some may still be without files.
    """
    root = _root(spark, "redeliveries", root)
    kept, history = BatchTable(f"{root}/kept"), BatchTable(f"{root}/history")
    handler = redelivery_handler(kept, history, BatchTable(f"{root}/progress"), _partitions(spark, tables_dir, kafka, partitions))
    await_done(run_batches(_topic(spark, tables_dir, kafka), f"{root}/checkpoint", handler, trigger))
    result = kept.read_all(spark, TOPIC_SCHEMA).select(*TOPIC_COLUMNS)
    newest = history.latest_before(spark, NO_BATCH, HISTORY_SCHEMA)
    return result if newest is None else result.unionByName(undecided(newest))


def _scored_parts(spark: SparkSession, tables_dir: str, root: str, trigger: dict | None, part,
                  kafka: dict | None = None) -> BatchTable:
    table = BatchTable(f"{root}/parts")
    with factor_model(spark, tables_dir).kept() as model:

        def handle(batch: DataFrame, batch_id: int) -> None:
            table.write(part(score_records(spread(batch), model)), batch_id)

        await_done(run_batches(_topic(spark, tables_dir, kafka), f"{root}/checkpoint", handle, trigger))
    return table


def stream_rejects_by_reason(spark: SparkSession, tables_dir: str, root: str | None = None,
                             trigger: dict | None = None, kafka: dict | None = None) -> DataFrame:
    """``hour_start, status, n_records``: scored and rejected messages per UTC hour of arrival."""
    root = _root(spark, "rejects-by-reason", root)

    def part(scored: DataFrame) -> DataFrame:
        return (scored.groupBy(utc_hour("timestamp").alias("hour_start"), "status")
                .agg(F.count(F.lit(1)).alias("n")))

    parts = _scored_parts(spark, tables_dir, root, trigger, part, kafka).read_all(
        spark, "hour_start timestamp, status string, n bigint")
    return parts.groupBy("hour_start", "status").agg(F.sum("n").cast("bigint").alias("n_records"))


def stream_model_error(spark: SparkSession, tables_dir: str, root: str | None = None,
                       trigger: dict | None = None, kafka: dict | None = None) -> DataFrame:
    """``day, n, rmse, mae`` of the saved model against streamed ratings, per UTC day of arrival."""
    root = _root(spark, "stream-model-error", root)

    def part(scored: DataFrame) -> DataFrame:
        err = F.col("rating") - F.col("prediction").cast("double")
        return (scored.where((F.col("status") == SCORED) & F.col("rating").isNotNull())
                .groupBy(utc_day("timestamp").alias("day"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae")))

    parts = _scored_parts(spark, tables_dir, root, trigger, part, kafka).read_all(
        spark, "day date, n bigint, sse double, sae double")
    sums = parts.groupBy("day").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"), F.sum("sae").alias("sae"))
    return sums.select("day", F.col("n").cast("bigint"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                       (F.col("sae") / F.col("n")).alias("mae"))


def recommend_for_stream_users(spark: SparkSession, tables_dir: str, root: str | None = None,
                               trigger: dict | None = None, k: int = 10, n: int = 100,
                               kafka: dict | None = None) -> DataFrame:
    """Top-k popular recommendations for each user who sends a scorable request, once per user."""
    root = _root(spark, "stream-user-recommendations", root)
    candidates = materialize(popular_candidates(spark, tables_dir, factor_model(spark, tables_dir), n), f"{root}/candidates")
    out = BatchTable(f"{root}/recommendations")
    schema = "user_id bigint, item_id int, title string, prediction float, rank int"

    def handle(batch: DataFrame, batch_id: int, model: FactorModel) -> None:
        scored = score_records(spread(batch), model)
        users = (scored.where((F.col("status") == SCORED) & F.col("request_ids"))
                 .select(F.col("user_id").cast("bigint").alias("user_id")).distinct())
        earlier = out.before(batch.sparkSession, batch_id, schema)
        if earlier is not None:
            users = users.join(earlier.select("user_id").distinct(), "user_id", "left_anti")
        out.write(recommend.recommend_popular(model, candidates, users, k, n_bound=n), batch_id)

    with factor_model(spark, tables_dir).kept() as model:
        await_done(run_batches(_topic(spark, tables_dir, kafka), f"{root}/checkpoint", lambda batch, number: handle(batch, number, model), trigger))
    return out.read_all(spark, schema).select("user_id", "item_id", "title", "prediction", "rank")
