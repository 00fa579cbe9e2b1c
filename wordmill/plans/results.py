"""Queries over saved word-count result directories read back as lines (``run_outputs``).

Each row is one line of one part file: (out_dir, part_file, line_no, line).
Ranked runs live in ``/out/ranked/<yyMMddHHmmss>`` and hold ``(word,count)``
lines; word-ordered results live in ``/out/by_word/<set>`` and hold
``word<TAB>count`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.results import parse_tsv_line, parse_tuple_line
from wordmill.functions.times import RUN_STAMP_FORMAT, parse_utc
from wordmill.operators.joins import join_bounded
from wordmill.sources.tables import read_table

RANKED_PREFIX = "/out/ranked/"
BY_WORD_PREFIX = "/out/by_word/"
# Lines of a part file that are numbered together.
LINES_PER_BLOCK = 100_000


def parsed_result_lines(lines: DataFrame, spark: SparkSession) -> DataFrame:
    """Result lines with ``kind``, ``run_time`` and the parsed ``word`` and ``cnt``.

    ``word`` and ``cnt`` are NULL for a line that does not parse in its
    directory's layout (and for directories of neither kind).
    """
    d = F.col("out_dir")
    kind = F.when(d.startswith(RANKED_PREFIX), "ranked").when(d.startswith(BY_WORD_PREFIX), "by_word")
    t_word, t_cnt = parse_tuple_line(F.col("line"))
    s_word, s_cnt = parse_tsv_line(F.col("line"))
    stamp = F.substring_index(d, "/", -1)
    return lines.select(
        "*",
        kind.alias("kind"),
        F.when(kind == "ranked", parse_utc(stamp, RUN_STAMP_FORMAT, spark)).alias("run_time"),
    ).select(
        "*",
        F.when(F.col("kind") == "ranked", t_word).when(F.col("kind") == "by_word", s_word).alias("word"),
        F.when(F.col("kind") == "ranked", t_cnt).when(F.col("kind") == "by_word", s_cnt).alias("cnt"),
    )


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_result_lines(read_table(spark, tables_dir, "run_outputs"), spark)


def run_directory_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result directory: kind, run time, parts, lines, bad lines, total count."""
    parsed = _parsed(spark, tables_dir)
    return parsed.groupBy("out_dir").agg(
        F.first("kind").alias("kind"),
        F.first("run_time").alias("run_time"),
        F.countDistinct("part_file").alias("n_parts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("cnt").isNull(), 1)).alias("n_bad"),
        F.sum("cnt").cast("bigint").alias("total_cnt"),
    )


def merge_run_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per word summed over every saved result directory: (word, cnt, n_dirs)."""
    ok = _parsed(spark, tables_dir).where(F.col("cnt").isNotNull())
    return ok.groupBy("word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.countDistinct("out_dir").alias("n_dirs")
    )


def skipped_lines_per_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that did not parse, per result directory: (out_dir, n_skipped)."""
    bad = _parsed(spark, tables_dir).where(F.col("cnt").isNull())
    return bad.groupBy("out_dir").agg(F.count(F.lit(1)).alias("n_skipped"))


def latest_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ranked run read back in saved order: (run_time, seq, word, cnt).

    The newest run is chosen from the small per-directory catalog.  Lines are
    numbered without a window over a whole part file: each block of
    ``LINES_PER_BLOCK`` lines is numbered on its own, and a running total over
    the list of blocks gives its offset.
    """
    parsed = _parsed(spark, tables_dir).where(F.col("kind") == "ranked")
    newest = parsed.where(F.col("run_time").isNotNull()).agg(F.max("run_time").alias("run_time"))
    run = join_bounded(parsed, newest, on="run_time", how="left_semi").where(F.col("cnt").isNotNull())
    run = run.withColumn("block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
    in_block = Window.partitionBy("part_file", "block").orderBy("line_no")
    numbered = run.select("run_time", "part_file", "block", "word", "cnt", F.row_number().over(in_block).alias("k"))
    sizes = run.groupBy("part_file", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part_file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part_file", "block", F.sum("n").over(earlier).alias("before"))
    return join_bounded(numbered, offsets, on=["part_file", "block"]).select(
        "run_time",
        (F.coalesce(F.col("before"), F.lit(0)) + F.col("k")).cast("bigint").alias("seq"),
        "word",
        "cnt",
    )


def ranked_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked run compared with the run before it: (run_time, word, cnt, prev_cnt, rank, prev_rank).

    One row per word of either run; values are NULL where the word is missing.
    """
    ranked = (F.col("kind") == "ranked") & F.col("run_time").isNotNull()
    parsed = _parsed(spark, tables_dir).where(ranked)
    # One row per run.
    following = F.lead("run_time").over(Window.orderBy("run_time"))
    steps = parsed.select("run_time").distinct().select("run_time", following.alias("next_time"))
    words = parsed.where(F.col("cnt").isNotNull()).groupBy("run_time", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    # Equal counts share a rank, so ranks are worked out over a run's distinct counts, which are few.
    above = Window.partitionBy("run_time").orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = words.groupBy("run_time", "cnt").agg(F.count(F.lit(1)).alias("n"))
    ranks = ranks.select("run_time", "cnt", (1 + F.coalesce(F.sum("n").over(above), F.lit(0))).alias("rank"))
    now = join_bounded(words, ranks, on=["run_time", "cnt"])
    before = join_bounded(now, steps.where(F.col("next_time").isNotNull()), on="run_time").select(
        F.col("next_time").alias("run_time"), "word", F.col("cnt").alias("prev_cnt"), F.col("rank").alias("prev_rank")
    )
    both = now.join(before, ["run_time", "word"], "full")
    return both.select("run_time", "word", "cnt", "prev_cnt", "rank", "prev_rank")


# Parsed result lines, as DuckDB states them (shared by the SQL below).
_PARSED = r"""
SELECT out_dir, part_file, line_no, kind, run_time,
       CASE WHEN c IS NOT NULL THEN w END AS word,
       CASE WHEN c < 0 THEN c + 4294967296 ELSE c END AS cnt
FROM (
  SELECT *,
    CASE kind WHEN 'ranked' THEN regexp_extract(line, '^\((.*),(-?[0-9]+)\)$', 1, 's')
              WHEN 'by_word' THEN regexp_extract(line, '^(.*)\t(-?[0-9]+)$', 1, 's') END AS w,
    TRY_CAST(CASE
      WHEN kind = 'ranked' AND regexp_matches(line, '^\((.*),(-?[0-9]+)\)$', 's')
        THEN regexp_extract(line, '^\((.*),(-?[0-9]+)\)$', 2, 's')
      WHEN kind = 'by_word' AND regexp_matches(line, '^(.*)\t(-?[0-9]+)$', 's')
        THEN regexp_extract(line, '^(.*)\t(-?[0-9]+)$', 2, 's') END AS BIGINT) AS c
  FROM (
    SELECT *,
      CASE WHEN starts_with(out_dir, '/out/ranked/') THEN 'ranked'
           WHEN starts_with(out_dir, '/out/by_word/') THEN 'by_word' END AS kind,
      CASE WHEN starts_with(out_dir, '/out/ranked/')
           THEN timezone('UTC', try_strptime('20' || regexp_extract(out_dir, '[^/]*$'), '%Y%m%d%H%M%S')) END AS run_time
    FROM run_outputs
  )
)
"""

# Directory catalog, as DuckDB states it.
RUN_DIRECTORY_CATALOG_SQL = f"""
SELECT out_dir, any_value(kind) AS kind, any_value(run_time) AS run_time,
       CAST(count(DISTINCT part_file) AS BIGINT) AS n_parts, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE cnt IS NULL) AS BIGINT) AS n_bad, CAST(sum(cnt) AS BIGINT) AS total_cnt
FROM ({_PARSED}) GROUP BY out_dir
"""

# Counts summed over all result directories, as DuckDB states them.
MERGE_RUN_OUTPUTS_SQL = f"""
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, CAST(count(DISTINCT out_dir) AS BIGINT) AS n_dirs
FROM ({_PARSED}) WHERE cnt IS NOT NULL GROUP BY word
"""

# The newest ranked run in saved order, as DuckDB states it.
LATEST_RUN_COUNTS_SQL = f"""
WITH p AS ({_PARSED}),
newest AS (SELECT max(run_time) AS t FROM p WHERE kind = 'ranked')
SELECT run_time, CAST(row_number() OVER (ORDER BY part_file, line_no) AS BIGINT) AS seq, word, cnt
FROM p WHERE kind = 'ranked' AND run_time = (SELECT t FROM newest) AND cnt IS NOT NULL
"""

# Unparsable lines per result directory, as DuckDB states them.
SKIPPED_LINES_PER_DIR_SQL = f"""
SELECT out_dir, CAST(count(*) AS BIGINT) AS n_skipped FROM ({_PARSED}) WHERE cnt IS NULL GROUP BY out_dir
"""

# Each ranked run beside the run before it, as DuckDB states it.
RANKED_RUN_CHANGES_SQL = f"""
WITH p AS (SELECT * FROM ({_PARSED}) WHERE kind = 'ranked' AND run_time IS NOT NULL),
runs AS (SELECT run_time, lag(run_time) OVER (ORDER BY run_time) AS prev_time FROM (SELECT DISTINCT run_time FROM p)),
w AS (SELECT run_time, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM p WHERE cnt IS NOT NULL GROUP BY run_time, word),
r AS (SELECT *, rank() OVER (PARTITION BY run_time ORDER BY cnt DESC) AS rank FROM w),
found AS (SELECT run_time, word FROM r
          UNION SELECT runs.run_time, r.word FROM runs JOIN r ON r.run_time = runs.prev_time)
SELECT f.run_time, f.word, a.cnt, b.cnt AS prev_cnt, a.rank, b.rank AS prev_rank
FROM found f JOIN runs ON runs.run_time = f.run_time
LEFT JOIN r a ON a.run_time = f.run_time AND a.word = f.word
LEFT JOIN r b ON b.run_time = runs.prev_time AND b.word = f.word
"""
