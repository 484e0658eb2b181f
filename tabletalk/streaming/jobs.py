"""Streaming jobs over the raw post feed and the readers of their outputs.

``feed_stream`` turns a folder of landing files (rows of ``file_name,
line_no, received_at, line``) into a stream.  Every ``start_*`` function wires
one job from such a stream into its sink with a checkpoint and returns the
running queries; ``run_to_end`` waits for queries started with the default
``availableNow`` trigger, which processes everything that has landed, in
micro-batches, and stops.  Starting the same job again with the same
checkpoint resumes after the last committed micro-batch.

Jobs:
    ingest      valid posts -> Parquet table partitioned by createdDay;
                rejected lines -> quarantine table (both exactly once)
    rejects     quarantine table, plus rejected lines per arrival hour and reason
    daily tags  posts per (lower-cased tag, UTC day); each post through its first
                delivery, dropped if that came over 48 hours after the post's time
    top tags    occurrences per exact tag, each post through its first delivery
    mentions    the latest n posts mentioning a term
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampType

from tabletalk.functions.dates import local_day, short_date
from tabletalk.functions.text import embed_url, mentions_term
from tabletalk.operators.posts import distinct_lower_tags
from tabletalk.operators.ranking import count_order, top_k, top_k_ranked
from tabletalk.schemas import FEED_LINE_SCHEMA, POST_DERIVED_SCHEMA, REJECT_SCHEMA
from tabletalk.sources.feeds import parse_post_lines, rejected_post_lines, valid_posts
from tabletalk.streaming.sinks import batch_log_writer, path_exists, read_batch_log

# A post first delivered later than this after its own time is not counted by the daily series.
LATENESS_LIMIT_HOURS = 48

DEFAULT_TRIGGER = {"availableNow": True}


def feed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed rows from Parquet landing files (a folder or a glob)."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def run_to_end(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def start_ingest(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str,
                 trigger: dict | None = None) -> list[StreamingQuery]:
    """Valid posts to a table partitioned by createdDay; rejected lines to a quarantine.

    Every line is parsed once.  Each micro-batch stores its posts and its rejected lines in folders
    of its own, replacing what an interrupted attempt at it left, so both hold every line
    exactly once even across restarts.
    """
    parsed = parse_post_lines(lines)
    # Only the quarantine keeps a line's text; without the others the micro-batch takes half the memory.
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (valid_posts(batch).write.mode("overwrite").partitionBy("createdDay")
             .parquet(f"{table_path}/batch_id={batch_id}"))
            rejected_post_lines(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    q = (parsed.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
         .trigger(**(trigger or DEFAULT_TRIGGER)).start())
    return [q]


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all micro-batches (none before the first)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return _read_batches(spark, table_path, POST_DERIVED_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _read_batches(spark, path, REJECT_SCHEMA)


REJECT_COUNT_SCHEMA = StructType([StructField("arrival_hour", TimestampType()),
                                  StructField("reason", StringType()), StructField("lines", LongType())])


def _summed_rejects(log: DataFrame) -> DataFrame:
    return log.groupBy("arrival_hour", "reason").agg(F.sum("lines").alias("lines"))


def start_reject_counts(lines: DataFrame, quarantine_path: str, counts_path: str, checkpoint_path: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Quarantine the rejected lines and count them per arrival hour and reason.

    Every line is parsed once.  Each micro-batch stores its rejected lines and their counts,
    replacing what an interrupted attempt at it left; an hour's count is the sum over all
    micro-batches, so lines of a collector's backlog count too.
    """
    rejected = parse_post_lines(lines).filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "received_at", "line", "reason")
    log = batch_log_writer(counts_path, _summed_rejects)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejected_post_lines(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            hours = batch.select(F.window("received_at", "1 hour").start.alias("arrival_hour"), "reason",
                                 F.lit(1).cast("long").alias("lines"))
            log(_summed_rejects(hours), batch_id)
        finally:
            batch.unpersist()

    q = (rejected.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
         .trigger(**(trigger or DEFAULT_TRIGGER)).start())
    return [q]


def read_reject_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return _summed_rejects(read_batch_log(spark, counts_path, REJECT_COUNT_SCHEMA))


FIRST_DELIVERY_SCHEMA = StructType([
    StructField("statusID", LongType()), StructField("received_at", TimestampType()),
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("createdAt", TimestampType()), StructField("hashTags", ArrayType(StringType()))])


def _first_per_post(deliveries: DataFrame) -> DataFrame:
    first = F.min(F.struct("received_at", "file_name", "line_no", "createdAt", "hashTags")).alias("first")
    return deliveries.groupBy("statusID").agg(first).select("statusID", "first.*")


def start_first_deliveries(lines: DataFrame, table_path: str, checkpoint_path: str,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """The tags of every post as its first accepted delivery gives them.

    First means the smallest (received_at, file_name, line_no), in whatever order the lines
    are read: a delivery that is read late but arrived earlier replaces the stored one.
    There is no watermark, so a collector's backlog counts however old it is.  Each micro-batch
    stores the first of its own deliveries of a post, and the smallest of those over all
    micro-batches is the post's first; so nothing is held in memory between micro-batches.
    """
    accepted = parse_post_lines(lines).filter(F.col("reason").isNull())
    deliveries = accepted.select(*[f.name for f in FIRST_DELIVERY_SCHEMA.fields])
    log = batch_log_writer(table_path, _first_per_post)
    q = (deliveries.writeStream.foreachBatch(lambda batch, n: log(_first_per_post(batch), n))
         .option("checkpointLocation", checkpoint_path).trigger(**(trigger or DEFAULT_TRIGGER)).start())
    return [q]


def read_first_deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    firsts = _first_per_post(read_batch_log(spark, table_path, FIRST_DELIVERY_SCHEMA))
    return firsts.select("statusID", "received_at", "createdAt", "hashTags")


TAG_CHANGE_SCHEMA = StructType([StructField("hashTag", StringType()), StructField("createdDay", DateType()),
                                StructField("change", LongType())])


def _tag_changes(accepted: DataFrame) -> DataFrame:
    """Counts to add for each post's first delivery, and to take off for one that it replaces.

    The state lists a post's deliveries with the time of the micro-batch that read them, which
    tells what the post counted for before the present one.
    """
    now = F.current_timestamp()
    on_time = F.col("received_at") <= F.col("createdAt") + F.make_dt_interval(hours=F.lit(LATENESS_LIMIT_HOURS))
    tags = F.when(on_time, distinct_lower_tags()).otherwise(F.array().cast("array<string>"))
    delivery = F.struct("received_at", "file_name", "line_no", local_day(F.col("createdAt")).alias("day"), tags.alias("tags"))
    posts = accepted.select("statusID", delivery.alias("delivery"), now.alias("read_at")).groupBy("statusID").agg(
        F.collect_list(F.struct("delivery", "read_at")).alias("seen"))
    earlier = F.filter("seen", lambda d: d.read_at != now)
    posts = posts.select(F.array_min("seen").delivery.alias("first"), F.array_min(earlier).delivery.alias("known"))

    def counted(delivery: str, change: int) -> Column:
        return F.transform(F.coalesce(F.col(f"{delivery}.tags"), F.array().cast("array<string>")), lambda tag: F.struct(
            tag.alias("hashTag"), F.col(f"{delivery}.day").alias("createdDay"), F.lit(change).cast("long").alias("change")))

    return posts.filter(~F.col("first").eqNullSafe(F.col("known"))).select(
        F.inline(F.concat(counted("first", 1), counted("known", -1))))


def _summed_changes(log: DataFrame) -> DataFrame:
    return log.groupBy("hashTag", "createdDay").agg(F.sum("change").alias("change")).filter("change != 0")


def start_daily_hashtag_counts(lines: DataFrame, table_path: str, checkpoint_path: str,
                               trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the number of posts per (lower-cased tag, UTC day) up to date in a table.

    A post counts through its first accepted delivery, by (received_at, file_name, line_no) in
    whatever order the lines are read, and not at all if that came over 48 hours after its own
    time.  Each micro-batch stores the counts it changes; a delivery that turns out to be
    earlier than the one counted takes that one's tags off again.
    """
    accepted = parse_post_lines(lines).filter(F.col("reason").isNull())
    changes = _tag_changes(accepted)
    log = batch_log_writer(table_path, _summed_changes)
    q = (changes.writeStream.outputMode("update").foreachBatch(lambda batch, n: log(_summed_changes(batch), n))
         .option("checkpointLocation", checkpoint_path).trigger(**(trigger or DEFAULT_TRIGGER)).start())
    return [q]


def read_daily_hashtag_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Posts per (lower-cased tag, UTC day) as of the last micro-batch."""
    counts = _summed_changes(read_batch_log(spark, table_path, TAG_CHANGE_SCHEMA))
    return counts.select("hashTag", short_date(F.col("createdDay")).alias("shortDate"), F.col("change").alias("count"))


def read_top_hashtags(spark: SparkSession, table_path: str, k: int = 10) -> DataFrame:
    """The k exact tags with the most occurrences."""
    counts = (read_first_deliveries(spark, table_path).select(F.explode("hashTags").alias("hashTag"))
              .groupBy("hashTag").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k_ranked(counts, count_order("hashTag"), k, "rank_no")
    return ranked.select(F.col("rank_no").cast("int"), "hashTag", "count").orderBy("rank_no")


def start_latest_mentions(lines: DataFrame, term: str, n: int, table_path: str, checkpoint_path: str,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep each micro-batch's n latest matching deliveries; the latest n overall is
    the latest n of those, so the table stays at n rows per micro-batch."""
    accepted = parse_post_lines(lines).filter(F.col("reason").isNull())
    matched = accepted.filter(mentions_term(F.col("filteredText"), term)).select(
        "userName", "statusID", "createdDate")
    order = [F.col("createdDate").desc(), F.col("statusID").desc()]
    write = batch_log_writer(table_path, lambda log: top_k(log, order, n))

    def keep_latest(batch: DataFrame, batch_id: int) -> None:
        write(top_k(batch, order, n), batch_id)

    q = (matched.writeStream.foreachBatch(keep_latest).option("checkpointLocation", checkpoint_path)
         .trigger(**(trigger or DEFAULT_TRIGGER)).start())
    return [q]


MENTION_SCHEMA = StructType([StructField("userName", StringType()), StructField("statusID", LongType()),
                             StructField("createdDate", StringType())])


def read_latest_mentions(spark: SparkSession, table_path: str, n: int) -> DataFrame:
    rows = read_batch_log(spark, table_path, MENTION_SCHEMA)
    top = top_k(rows, [F.col("createdDate").desc(), F.col("statusID").desc()], n)
    return top.select("userName", "statusID", "createdDate",
                      embed_url(F.col("userName"), F.col("statusID")).alias("statusText"))
