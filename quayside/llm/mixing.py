"""Mixing the sources of a corpus to target weights, by Sainte-Laguë apportionment.

Blocks of equally many words go to the sources of the whole corpus by highest
quotients, which gives every source an integer quota.  Documents are dealt
into shards of bounded size, and the words of a quota go to the shards by
largest remainders, so rounding errors don't add up.  A seeded order then
decides which documents give them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.llm.anchors import stored
from quayside.operators.numbering import global_row_number
from quayside.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 8
SHARD_WORDS = 1 << 17
WORD = r"[^\x20\x09-\x0D]+"


def highest_quotients(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë seats: each next seat goes to the highest ``votes / (2 * seats + 1)``; on a tie, to the first."""
    held = np.zeros(len(votes), np.int64)
    total = votes.sum()
    if seats <= 0 or total <= 0:
        return held
    low, high = 0.0, 2.0 * votes.max()
    while low < (middle := (low + high) / 2) < high:
        few = np.ceil(votes / middle - 0.5).sum() <= seats
        low, high = (low, middle) if few else (middle, high)
    held = np.ceil(votes / high - 0.5).astype(np.int64)
    tied = np.argsort(-np.round(votes / (2 * held + 1) / high, 12), kind="stable")
    held[tied[:seats - int(held.sum())]] += 1
    return held


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_PASSES) -> DataFrame:
    """Words that each source should give: ``place, source, source_size, target``.

    Sources in code point order, NULL last, weigh ``weights``, repeated.  They
    split ``share`` times all words.  No target exceeds ``most`` times its
    source's words; what is over goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = stored(global_row_number(totals, [F.col("source").asc_nulls_last()], "place")
                      .withColumn("weight", F.element_at(cycle, (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")))
                      .withColumn("most", F.col("source_size") * float(most)), "source-weights")
    wanted = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("most") <= level * F.col("weight")
        held, open_weight = weighted.agg(F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
                                         F.sum(F.when(~full, F.col("weight")))).first()
        after = (wanted - held) / open_weight if open_weight else level
        if after <= level:
            break
        level = after
    return weighted.select("place", "source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_PASSES,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id, source, size, source_size, target, taken`` for every
    input row.  ``taken`` counts repeats and is at most ``most`` times the
    size.  Documents stand in a seeded order, and a source takes the words
    of its quota from the front, in whole passes first, so a shard cuts at
    most one document of each source.  A NULL or empty text has size 0.  The
    same rows and seed give the same mix.
    """
    sizes = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sizes = stored(sizes, "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source"), "source-targets")
    shards = (sizes.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = sizes.withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards)))

    def apportion(sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("place")
        votes = sources["target"].to_numpy()
        return pd.DataFrame({"place": sources["place"], "blocks": highest_quotients(votes, round(votes.sum() / block_words))})

    blocks = targets.select(F.lit(0).alias("corpus"), "place", "target").groupBy("corpus").applyInPandas(apportion, "place bigint, blocks bigint")
    quota = F.least(F.col("blocks") * block_words, most * F.col("source_size")).cast("decimal(19,0)")
    parts = (dealt.groupBy(F.col("shard").alias("_shard"), "source").agg(F.sum("size").alias("part"))
             .join(targets.join(blocks, "place").withColumn("quota", quota), F.col("source").eqNullSafe(F.col("_source"))).drop("source"))
    whole = F.greatest("source_size", F.lit(1))
    share_of = F.col("quota") * F.col("part").cast("decimal(19,0)")
    parts = parts.withColumn("over", (share_of % whole).cast("bigint")).withColumn("words", ((share_of - F.col("over")) / whole).cast("bigint"))
    source = Window.partitionBy("_source")
    left = F.col("quota").cast("bigint") - F.sum("words").over(source)
    quotas = parts.withColumn("words", F.col("words") + (F.row_number().over(source.orderBy(F.desc("over"), "_shard")) <= left).cast("bigint"))
    line = Window.partitionBy("shard", "source").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.when(F.col("part") > 0, F.col("words") % F.col("part")).otherwise(0)
    passes = F.when(F.col("part") > 0, F.floor(F.col("words") / F.col("part"))).otherwise(0)
    return (dealt.withColumn("before", F.coalesce(F.sum("size").over(line), F.lit(0)))
            .join(quotas, (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before"))))
                    .cast("bigint").alias("taken")))


def mixed_texts(documents: DataFrame, **options) -> DataFrame:
    """The mix as texts: ``doc_id, source, pass, n_words, text``, one row for each time a document is taken.

    A document that the mix takes in part gives its first words, joined by
    one space.  ``options`` are those of ``mix_sources``.  Rows that repeat
    an id and a size are taken equally often.
    """
    taken = (mix_sources(documents, **options).where("taken > 0").groupBy(F.col("doc_id").alias("_id"), "size")
             .agg(F.max("taken").alias("taken")))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)).alias("pass")
    words = F.least("size", F.col("taken") - F.col("pass") * F.col("size"))
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("n_words").cast("int")), " ")
    return (texts.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
            .where(F.regexp_count("text", F.lit(WORD)) == F.col("size"))
            .select("doc_id", "source", "size", "taken", "text", passes).withColumn("n_words", words)
            .select("doc_id", "source", "pass", "n_words",
                    F.when(F.col("n_words") == F.col("size"), F.col("text")).otherwise(first).alias("text")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed 5 : 2 : 1 to one and a half times the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("source")
