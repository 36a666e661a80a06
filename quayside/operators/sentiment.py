"""Lexicon polarity of texts: tokens joined to a small lexicon table, negation and boosting from the previous token.

The lexicon is a table of ``(word, valence)``.  The built-in one is small and of
fixed size, so it is broadcast; for a caller's table Spark chooses the join.  A negator before a word flips and damps its valence, a
booster before it strengthens it.  Scores per document are the sums of
positive and negative valences and a compound score ``s / sqrt(s^2 + 15)``
in -1..1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A small market-news lexicon of our own: word and valence.
LEXICON = [
    ("good", 1.9), ("strong", 2.3), ("growth", 1.6), ("record", 1.2), ("steady", 0.8), ("beats", 1.5),
    ("raises", 1.3), ("gain", 1.8), ("bad", -2.5), ("weak", -1.9), ("loss", -1.8), ("decline", -1.6),
    ("misses", -1.5), ("cuts", -1.2), ("fall", -1.4), ("risk", -1.1),
]
NEGATORS = ["not", "no", "never"]
BOOSTERS = {"very": 0.293, "sharply": 0.293}
NEGATION_FACTOR = -0.74
ALPHA = 15.0


def lexicon_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LEXICON, "word string, valence double")


def polarity(docs: DataFrame, key: str, text_col: str, lexicon: DataFrame | None = None) -> DataFrame:
    """Per document: token count, positive and negative sums and the compound score.

    ``lexicon`` is a table of lower-case ``word`` and ``valence``; a word listed twice counts with its mean.
    """
    spark = docs.sparkSession
    words = docs.select(key, F.split(F.lower(F.col(text_col)), r"[^a-z']+").alias("_words"))
    tokens = words.select(key, "_words", F.posexplode("_words").alias("_pos", "word"))
    tokens = tokens.filter(F.length("word") > 0)
    # The previous word comes from the document's own word array (positions from 0), so a long
    # document needs no window and no shuffle; separators only leave empty words at the ends.
    prev = F.when(F.col("_pos") > 0, F.element_at("_words", F.col("_pos").cast("int")))
    boost = F.coalesce(F.element_at(F.create_map(*[x for k, v in BOOSTERS.items() for x in (F.lit(k), F.lit(v))]),
                                    prev), F.lit(0.0))
    marked = tokens.withColumn("_neg", prev.isin(*NEGATORS)).withColumn("_boost", boost).drop("_words")
    words_once = (F.broadcast(lexicon_table(spark)) if lexicon is None
                  else lexicon.groupBy("word").agg(F.avg("valence").alias("valence")))
    scored = marked.join(words_once, "word", "left")
    v = F.col("valence") + F.signum(F.col("valence")) * F.col("_boost")
    v = F.when(F.col("_neg"), v * NEGATION_FACTOR).otherwise(v)
    per_doc = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0.0)).alias("positive"),
        F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0.0)).alias("negative"))
    s = F.col("positive") + F.col("negative")
    return per_doc.withColumn("compound", s / F.sqrt(s * s + F.lit(ALPHA)))
