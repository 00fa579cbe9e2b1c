"""Finding phrases in a corpus through an index that is written once.

The index holds every pair of neighbouring words with the word after it and the
places where it begins, sorted by these words, a count for each three words, and
the lines as words.  A phrase can only stand where any three of its words do, so
a search drops phrases with three words that the corpus lacks, and visits only
the places of the rarest three.  Longer phrases are then compared with the lines
there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import split_words
from wordmill.operators.joins import join_bounded

PAIRS, COUNTS, LINES = "pairs", "counts", "lines"


def _pairs(words: Column) -> Column:
    """Every word with the next one as ``pair``, and the word ``after`` it, null at the end.

    A space can't be part of a word, so it joins a pair without doubt.
    """
    n = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.zip_with(pairs, F.slice(words, 3, n), lambda pair, after: F.struct(pair.alias("pair"), after.alias("after")))


def write_phrase_index(lines: DataFrame, location: str) -> None:
    """Write the index of ``lines`` (file_id, line_no, line) to the new folder ``location``."""
    spark = lines.sparkSession
    words = lines.select("file_id", "line_no", split_words(F.col("line")).alias("words")).where(F.size("words") > 1)
    words.write.parquet(f"{location}/{LINES}")
    words = spark.read.parquet(f"{location}/{LINES}")
    places = words.select("file_id", "line_no", F.posexplode(_pairs(F.col("words"))).alias("place", "found"))
    places = places.select("found.*", "file_id", "line_no", (F.col("place") + 1).cast("long").alias("pos"))
    order = ["pair", "after", "file_id", "line_no", "pos"]
    # The range also follows the place, so that a very common pair is spread over several files.
    places.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{location}/{PAIRS}")
    counts = spark.read.parquet(f"{location}/{PAIRS}").where("after IS NOT NULL").groupBy("pair", "after")
    counts.agg(F.count("*").alias("times")).write.parquet(f"{location}/{COUNTS}")


def find_phrases(spark: SparkSession, location: str, phrases: DataFrame, searches: str) -> DataFrame:
    """Every place of each ``phrase`` in the index at ``location``: (phrase, file_id, line_no, pos).

    A phrase is a line of two or more words; spaces at its end don't count.
    Repeated phrases are looked up once, and null ones or single words not at all.
    ``searches`` is a new folder for the phrases as they are looked up.
    """
    index = {name: spark.read.parquet(f"{location}/{name}") for name in (PAIRS, COUNTS, LINES)}
    three = ["pair", "after"]

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{searches}/{name}")
        return spark.read.parquet(f"{searches}/{name}")

    words = split_words(F.col("phrase"))
    asked = stored(phrases.select(F.rtrim("phrase").alias("phrase")).distinct().where(F.size(words) > 1), "phrases")
    # A phrase of two words is a pair.
    pairs = stored(asked.where(F.size(words) == 2).select(F.col("phrase").alias("pair")), "pairs")

    # Split before they are taken apart, or else Spark splits a phrase again for each of its words.
    split = asked.select("phrase", words.alias("w")).where(F.size("w") > 2)
    # Most phrases drop out by their first three words, so that few are taken apart.
    first = split.selectExpr("phrase", "concat(w[0], ' ', w[1]) AS pair", "w[2] AS after")
    begun = first.join(index[COUNTS], three, "left_semi").select("phrase", F.monotonically_increasing_id().alias("key"))
    begun = stored(begun, "begun")
    n = F.size("words") - 2
    parts = begun.select("key", words.alias("words")).select(
        "key", n.alias("n"), F.posexplode(F.slice(_pairs(F.col("words")), F.lit(1), n)).alias("offset", "found")
    )
    rated = join_bounded(index[COUNTS], parts.select("key", "n", "offset", "found.*"), three).groupBy("key", "n").agg(
        F.count("*").alias("known"), F.min_by(F.struct(*three, "offset"), "times").alias("rarest")
    )
    rarest = stored(rated.where("known = n").select("key", "rarest.*"), "rarest")

    # The places of all pairs asked for are read from the index at once, for short and long phrases alike.
    wanted = stored(pairs.unionByName(rarest.select("pair")).distinct(), "wanted")
    near = stored(join_bounded(index[PAIRS], wanted, "pair", "left_semi"), "near")
    short = join_bounded(near, pairs, "pair")
    places = join_bounded(near, rarest, three)
    places = places.select("key", "file_id", "line_no", (F.col("pos") - F.col("offset")).alias("pos")).where("pos > 0")
    found = stored(places.join(begun, "key").drop("key"), "places")

    lines = join_bounded(index[LINES], found, ["file_id", "line_no"])
    long = lines.where(F.slice("words", F.col("pos").cast("int"), F.size(words)) == words)
    columns = ["phrase", "file_id", "line_no", "pos"]
    return short.withColumnRenamed("pair", "phrase").select(columns).unionAll(long.select(columns))
