"""Queries over the delivered line feed (``line_feed``).

The feed may deliver a message more than once.  Queries that count messages
use each ``line_id`` once, from its lowest attempt; queries that describe
what was stored (``lines_from_column``, ``tokenize``) use every row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.times import utc_date
from wordmill.operators.deliveries import first_deliveries
from wordmill.operators.joins import join_bounded
from wordmill.operators.spelling import suggestions
from wordmill.operators.words import count_words, tokenize
from wordmill.plans.sql_fragments import HAS_WORDS, LINES_OF, WORDS_OF
from wordmill.sources.columns import lines_from_column
from wordmill.sources.tables import read_table, spread
from wordmill.storage import work_dir

# Heavy hitters: report every word with at least this share of all words ...
HEAVY_SHARE = 0.002
# ... and never one below this share; counts may be off by at most ERROR_SHARE.
LIGHT_SHARE = 0.001
ERROR_SHARE = 0.0005
# Frequent-items sketch size.  Its count error is at most about 3.5 / size of
# all words, i.e. about 0.0002 here, inside ERROR_SHARE.
SKETCH_ITEMS = 16384


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "line_feed"))


def _messages(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    feed = _feed(spark, tables_dir).select("line_id", "attempt", *columns)
    return first_deliveries(feed, ["line_id", *columns])


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every stored feed row: (line_id, attempt, line_no, line)."""
    feed = _feed(spark, tables_dir).select("line_id", "attempt", "line")
    return lines_from_column(feed, "line", keep=["line_id", "attempt"])


def feed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every stored feed row: (line_id, attempt, line_no, pos, word)."""
    lines = feed_lines(spark, tables_dir)
    return tokenize(lines, keep=["line_id", "attempt", "line_no"], with_pos=True)


def word_count_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per producer, each message once: (source_id, word, cnt).

    One producer sends a large share of the feed; the (source_id, word)
    counts are combined inside every task before the shuffle, so the hot
    producer's frequent words arrive pre-summed.
    """
    msgs = _messages(spark, tables_dir, ["source_id", "line"])
    words = tokenize(lines_from_column(msgs, "line", keep=["source_id"], numbered=False), keep=["source_id"])
    return count_words(words, by=["source_id"])


def event_time_window_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per UTC hour of event time, each message once: (window_start, word, cnt).

    Messages without an event time are left out.  ``window`` aligns hours to
    the epoch, so buckets are UTC hours whatever the session time zone.
    """
    msgs = _messages(spark, tables_dir, ["event_time", "line"]).where(F.col("event_time").isNotNull())
    hourly = msgs.select(F.window("event_time", "1 hour").start.alias("window_start"), "line")
    words = tokenize(lines_from_column(hourly, "line", keep=["window_start"], numbered=False), keep=["window_start"])
    return count_words(words, by=["window_start"])


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The more frequent word that each word of the feed most likely misspells.

    Every message counts once.  Words are what stands between spaces and line
    ends; see ``wordmill.operators.spelling.suggestions``.
    """
    msgs = _messages(spark, tables_dir, ["line"])
    words = msgs.select(F.explode(F.split("line", "[ \\r\\n]+")).alias("word")).where("word <> ''")
    counts = count_words(words)
    location = work_dir(spark, f"spelling-{uuid.uuid4().hex}")
    counts.write.parquet(location)
    return suggestions(spread(spark.read.parquet(location)))


def trending_words(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Each UTC day's words against the ``days`` before: (day, word, cnt, prev_cnt, growth).

    ``growth`` is the word's share of the day's words over its share of the
    earlier days', null where it did not occur then.  Every message counts once,
    by its event time.
    """
    msgs = _messages(spark, tables_dir, ["event_time", "line"]).where("event_time is not null")
    daily = msgs.select(utc_date(F.col("event_time"), spark).alias("day"), "line")
    counts = count_words(tokenize(lines_from_column(daily, "line", keep=["day"], numbered=False), keep=["day"]), by=["day"])

    def with_past(df: DataFrame, keys: list[str], now: str, before: str) -> DataFrame:
        """Each day's value next to the sum of the days before; every row is added to the days after it."""
        ahead = df.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(days))))
        today = F.col("_ahead") == 0
        values = [F.when(today, F.col(now)).alias(now), F.when(~today, F.col(now)).alias(before)]
        moved = ahead.select(F.date_add("day", F.col("_ahead")).alias("day"), *keys, *values)
        sums = moved.groupBy("day", *keys).agg(F.sum(now).alias(now), F.coalesce(F.sum(before), F.lit(0)).alias(before))
        return sums.where(F.col(now).isNotNull())

    totals = with_past(counts.groupBy("day").agg(F.sum("cnt").alias("total")), [], "total", "prev_total")
    words = join_bounded(with_past(counts, ["word"], "cnt", "prev_cnt"), totals, on="day")
    share, past = F.col("cnt") / F.col("total"), F.col("prev_cnt") / F.nullif("prev_total", F.lit(0))
    return words.select("day", "word", "cnt", "prev_cnt", F.when(F.col("prev_cnt") > 0, share / past).alias("growth"))


def heavy_hitters(words: DataFrame) -> DataFrame:
    """Words holding at least ``HEAVY_SHARE`` of all words, with estimated counts.

    One aggregation computes the exact total and a frequent-items sketch per
    task; only the fixed-size sketches are merged, so the vocabulary is never
    shuffled.  With count error at most ``ERROR_SHARE`` of the total, keeping
    estimates at or above ``HEAVY_SHARE - ERROR_SHARE`` reports every word at
    ``HEAVY_SHARE`` and none under ``LIGHT_SHARE``.
    """
    k = int(1 / LIGHT_SHARE)
    summary = words.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(word, {k}, {SKETCH_ITEMS})").alias("top"),
    )
    cut = HEAVY_SHARE - ERROR_SHARE
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * F.lit(cut)).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est")
    )


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter words of the feed, each message once: (word, est)."""
    msgs = _messages(spark, tables_dir, ["line"])
    return heavy_hitters(tokenize(lines_from_column(msgs, "line", numbered=False)))


# Lines of every stored feed row, as DuckDB states them.
FEED_LINES_SQL = f"""
SELECT line_id, attempt, CAST(n AS BIGINT) AS line_no, l AS line FROM (
  SELECT line_id, attempt, unnest(generate_series(1, len(ls))) AS n, unnest(ls) AS l
  FROM (SELECT line_id, attempt,
               regexp_split_to_array(regexp_replace(line, '(\\r\\n|\\r|\\n)\\z', ''), '\\r\\n|\\r|\\n') AS ls
        FROM line_feed WHERE line <> '')
)
"""

# Words of every stored feed row, as DuckDB states them.
FEED_TOKENS_SQL = f"""
WITH lines AS ({FEED_LINES_SQL}),
ws AS (
  SELECT line_id, attempt, line_no,
         CASE WHEN {HAS_WORDS.format(line="line")} THEN string_split(rtrim(line, ' '), ' ') ELSE [] END AS w
  FROM lines
)
SELECT line_id, attempt, line_no, CAST(p AS BIGINT) AS pos, word FROM (
  SELECT line_id, attempt, line_no, unnest(generate_series(1, len(w))) AS p, unnest(w) AS word
  FROM ws WHERE len(w) > 0
)
"""

# Each message once: the lowest attempt of every line_id.
_FIRST_DELIVERIES = """
SELECT * FROM line_feed
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY attempt) = 1
"""

# Words per producer, each message once, as DuckDB states them.
WORD_COUNT_PER_SOURCE_SQL = f"""
WITH m AS ({_FIRST_DELIVERIES}),
lines AS (SELECT source_id, {LINES_OF.format(text="line")} AS line FROM m WHERE line <> ''),
words AS (SELECT source_id, {WORDS_OF.format(line="line")} AS word FROM lines WHERE {HAS_WORDS.format(line="line")})
SELECT source_id, word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY source_id, word
"""

# Words per UTC day against the seven days before, as DuckDB states it.
TRENDING_WORDS_SQL = f"""
WITH m AS ({_FIRST_DELIVERIES}),
lines AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, {LINES_OF.format(text="line")} AS line
          FROM m WHERE line <> '' AND event_time IS NOT NULL),
words AS (SELECT day, {WORDS_OF.format(line="line")} AS word FROM lines WHERE {HAS_WORDS.format(line="line")}),
c AS (SELECT day, word, count(*) AS cnt FROM words GROUP BY day, word),
t AS (SELECT day, sum(cnt) AS total FROM c GROUP BY day),
p AS (SELECT c.day, c.word, c.cnt, coalesce(sum(b.cnt), 0) AS prev_cnt
      FROM c LEFT JOIN c b ON b.word = c.word AND b.day BETWEEN c.day - 7 AND c.day - 1 GROUP BY ALL)
SELECT p.day, p.word, p.cnt, CAST(p.prev_cnt AS BIGINT) AS prev_cnt,
       CASE WHEN p.prev_cnt > 0 THEN (p.cnt / t.total)
            / (p.prev_cnt / (SELECT sum(total) FROM t b WHERE b.day BETWEEN p.day - 7 AND p.day - 1)) END AS growth
FROM p JOIN t ON t.day = p.day
"""

# Words per UTC hour of event time, each message once, as DuckDB states them.
EVENT_TIME_WINDOW_WORD_COUNT_SQL = f"""
WITH m AS ({_FIRST_DELIVERIES}),
lines AS (SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, {LINES_OF.format(text="line")} AS line
          FROM m WHERE line <> '' AND event_time IS NOT NULL),
words AS (SELECT window_start, {WORDS_OF.format(line="line")} AS word FROM lines WHERE {HAS_WORDS.format(line="line")})
SELECT window_start, word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY window_start, word
"""


def late_arrivals_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages by whole hours from event time to first arrival: (delay_hours, n_messages, n_later).

    ``n_later`` counts the messages with a longer delay, which a stream that
    waits ``delay_hours + 1`` hours for late rows may lose.  Messages without
    an event time are left out.
    """
    feed = read_table(spark, tables_dir, "line_feed")
    first = feed.groupBy("line_id").agg(F.min(F.struct("arrival_time", "attempt", "event_time")).alias("m"))
    micros = F.unix_micros("m.arrival_time") - F.unix_micros("m.event_time")
    delays = first.where("m.event_time is not null").select(F.floor(micros / 3_600_000_000).alias("delay_hours"))
    counts = delays.groupBy("delay_hours").agg(F.count("*").alias("n_messages"))
    # One row per delay, so this order is over a few rows.
    later = Window.orderBy(F.desc("delay_hours")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("n_later", F.coalesce(F.sum("n_messages").over(later), F.lit(0)).cast("long"))


def repair_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's text with wrong decoding undone: (line_id, source_id, line, repaired).

    Producers marked ``latin-1`` send UTF-8 text that was decoded as latin-1.
    Their texts are turned back into bytes and decoded as UTF-8.  Texts for
    which that is impossible stay as received, as do all other producers' texts.
    """
    latin = read_table(spark, tables_dir, "feed_sources").where(F.col("encoding") == "latin-1")
    latin = latin.select("source_id", F.lit(True).alias("latin"))
    messages = join_bounded(_messages(spark, tables_dir, ["source_id", "line"]), latin, on="source_id", how="left")
    line = F.col("line")
    one_byte = F.when(F.col("latin") & ~line.rlike(r"[^\x00-\xFF]"), line)
    decoded = F.encode(one_byte, "ISO-8859-1").cast("string")
    fixed = F.when(F.is_valid_utf8(decoded), decoded).otherwise(line)
    return messages.select("line_id", "source_id", fixed.alias("line"), (~fixed.eqNullSafe(line)).alias("repaired"))
