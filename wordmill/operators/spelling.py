"""Which more frequent word a word most likely misspells.

Two words are at most two edits apart if both give one pattern: some characters
masked in both (replaced), others left out of one (inserted or deleted).  Any two
words that share a pattern are that close, so for each pattern only the most
frequent word matters.  No two words are compared: the words of a pattern are put
in order once, and each one looks at the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_DISTANCE = 2
# The number of patterns grows with the square of a word's length; longer words are matched by thirds.
PATTERN_LENGTH = 24
MASK = "\n"  # no word holds a line feed
PATTERNS_PER_TASK = 1_000_000  # about 100 MB to sort


def patterns(counts: DataFrame) -> DataFrame:
    """Every pattern of each word with up to two edits: (word, cnt, pattern).

    A pattern shows its own edits: it holds a ``MASK`` for each character masked,
    and is shorter than the word by the characters left out.
    """
    size = F.char_length("word")
    edits = F.array(F.lit(""), F.lit(MASK))
    no_edit = F.array(F.lit(""))
    rows = counts.select("word", "cnt", F.explode(F.sequence(F.lit(0), size)).alias("j"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.col("j") - 1, F.lit(0)))).alias("i"))
    for place, edit in (("i", "x"), ("j", "y")):
        rows = rows.select("*", F.explode(F.when(F.col(place) > 0, edits).otherwise(no_edit)).alias(edit))

    def part(start: str, length: str):
        return F.expr(f"substring(word, {start}, {length})")

    head = F.when(F.col("i") > 0, F.concat(part("1", "i - 1"), "x")).otherwise("")
    middle = part("i + 1", "if(j > 0, j, char_length(word) + 1) - i - 1")
    tail = F.when(F.col("j") > 0, F.concat("y", part("j + 1", "char_length(word)"))).otherwise("")
    return rows.select("word", "cnt", F.concat(head, middle, tail).alias("pattern"))


def _near_short(counts: DataFrame) -> DataFrame:
    """For each word, the nearest more frequent one of every pattern, with the distance that the pattern proves."""
    left_out = F.char_length("word") - F.char_length("pattern")
    masked = F.char_length("pattern") - F.char_length(F.replace("pattern", F.lit(MASK)))
    # More frequent words come first, so no word has to look at those after it.
    before = Window.partitionBy("pattern").orderBy(F.desc("cnt"), "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    word = F.struct((-F.col("cnt")).alias("order"), F.col("word").alias("suggestion"))
    best = [F.first(F.when(left_out == n, word), ignorenulls=True).over(before).alias(f"best_{n}") for n in range(MAX_DISTANCE + 1)]
    # A word has about twice its length squared of patterns, so they need more tasks than the words do.
    number = counts.agg(F.sum(2 * F.char_length("word") * F.char_length("word"))).first()[0] or 0
    found = patterns(counts).repartition(number // PATTERNS_PER_TASK + 1, "pattern").select("*", *best)

    def near(n: int):
        distance = masked + left_out + n
        order = F.col(f"best_{n}.order")
        close = (distance <= MAX_DISTANCE) & (-order > F.col("cnt"))
        return F.when(close, F.struct(distance.alias("distance"), order.alias("order"), F.col(f"best_{n}.suggestion").alias("suggestion")))

    nearest = found.select("word", "cnt", F.least(*map(near, range(MAX_DISTANCE + 1))).alias("nearest"))
    return nearest.where("nearest IS NOT NULL").select("word", "cnt", "nearest.*")


def _near_long(counts: DataFrame) -> DataFrame:
    """Pairs of long words within two edits: one third of the one stands in the other, at most two characters off."""
    third = F.expr("cast(size div 3 as int)")
    words = counts.withColumn("size", F.char_length("word"))
    parts = words.select("word", "cnt", "size", F.explode(F.array(*map(F.lit, range(3)))).alias("part"), third.alias("third"))
    start = F.expr("part * third + 1")
    length = F.expr("if(part = 2, size - 2 * third, third)")
    known = parts.select(
        F.col("word").alias("suggestion"), F.col("cnt").alias("_cnt"), "size", "part", F.substring("word", start, length).alias("text")
    )
    others = F.sequence(F.col("size") - MAX_DISTANCE, F.col("size") + MAX_DISTANCE)
    sizes = words.select("word", "cnt", F.explode(others).alias("size")).withColumn("third", third)
    sizes = sizes.select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("part"))
    sizes = sizes.select("*", F.explode(F.sequence(F.lit(-MAX_DISTANCE), F.lit(MAX_DISTANCE))).alias("shift"))
    asked = sizes.where(start + F.col("shift") > 0).select(
        "word", "cnt", "size", "part", F.substring("word", start + F.col("shift"), length).alias("text")
    )
    near = asked.join(known.hint("merge"), ["size", "part", "text"]).where("_cnt > cnt").select("word", "cnt", "suggestion", "_cnt").distinct()
    distance = F.levenshtein("word", "suggestion", MAX_DISTANCE)
    return near.select("word", "cnt", distance.alias("distance"), (-F.col("_cnt")).alias("order"), "suggestion").where("distance >= 0")


def suggestions(counts: DataFrame) -> DataFrame:
    """For each word of ``counts`` (word, cnt) the likeliest correction: (word, cnt, suggestion, suggestion_cnt, distance).

    Candidates are more frequent words at most two inserted, deleted or
    replaced characters away.  The nearest wins, then the most frequent, then the
    first in byte order.  Words without candidates are left out.
    """
    size = F.char_length("word")
    short = _near_short(counts.where(size <= PATTERN_LENGTH))
    long = _near_long(counts.where(size > PATTERN_LENGTH - MAX_DISTANCE))
    best = short.unionByName(long).groupBy("word", "cnt").agg(F.min(F.struct("distance", "order", "suggestion")).alias("best"))
    return best.select(
        "word", "cnt", "best.suggestion", (-F.col("best.order")).alias("suggestion_cnt"), F.col("best.distance").cast("int").alias("distance")
    )
