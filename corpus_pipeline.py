"""Corpus preparation in stages: from raw documents to a training mix.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before kept, and returns the documents it keeps.  ``data_dir`` holds the
tables that a stage learns from or compares with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.anchors import stored
from quayside.llm.contamination import benchmark_hits
from quayside.llm.mixing import mixed_texts
from quayside.llm.neighbours import near_duplicates
from quayside.llm.suffixes import without_earlier_strings
from quayside.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from quayside.sources.tables import read_table

#: Share of a document's words from which a short benchmark item rejects it.
SHORT_ITEM_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out()).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(docs, fit_toxicity(docs, labels), carry=True)
    return scores.where("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: that of the smallest id.

    A document without an id can't be named as a duplicate, and stays.
    """
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that an earlier one holds; one left without a word goes."""
    cut = without_earlier_strings(docs, carry=True).where(F.col("kept_text").rlike(r"\S") | (F.col("n_removed") == 0))
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document.text")),
               "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("document.n_chars"))}
    return cut.select(*[changed.get(c, F.col(f"document.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark.

    An item shorter than a passage, such as the answer "yes", stands in many
    clean documents.  It only rejects one that is little more than that item.
    """
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), carry=True, short_share=SHORT_ITEM_SHARE)
    return hits.where("n_hit = 0").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: the texts taken of each source, repeats as rows of their own."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again as the next one's input."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
