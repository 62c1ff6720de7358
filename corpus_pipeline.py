"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``. ``run`` writes each stage's result as
Parquet in the shared folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.io import fresh_path
from tallyfold.llm import decontamination, near_duplicates, packing, quality, repeated_passages
from tallyfold.llm.base import read
from tallyfold.llm.tokens import tokenizer_path


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text renamed, so that none clashes with an operator's own."""
    return docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")})


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return found.select(*(c if c in ("doc_id", "text") else F.col(f"`own_{c}`").alias(c) for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are judged as texts without words. Equal texts are judged alike, so repeated
    rows all stay or all go. Without any labels every document stays.
    """
    model = quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    return _restored(quality.score_quality(_apart(docs), model).where(F.col("score") >= quality.THRESHOLD), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one document: the one with the least id.

    Rows without an id come last, and equal ids are ordered by a hash of their texts. Of rows that
    repeat both id and text any one stays. Null and empty texts are equal to each other.
    """
    classes = near_duplicates.near_duplicate_classes(docs).groupBy("group_id", "doc_id", "text_id").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_id", "copies")).alias("first")
    kept = classes.groupBy("group_id").agg(first).select(F.concat_ws(" ", "first.doc_id", "first.text_id").alias("row"), "first.copies")
    row = F.concat_ws(" ", F.col("doc_id").cast("long"), near_duplicates.text_id())
    found = _apart(docs).withColumn("row", row).join(kept, "row")
    # Only repeated rows are shuffled to find one of each.
    once = found.where("copies = 1").unionByName(found.where("copies > 1").dropDuplicates(["row"]))
    return _restored(once, docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has out of every text.

    No row goes: null texts stay null, and a text of nothing but repeats becomes empty. Rows without
    an id count as the earliest. ``n_chars``, where there is one, follows the shorter text.
    """
    found = repeated_passages.without_repeats(_apart(docs), whole_characters=True)
    text = F.col("kept").cast("string")
    new = {"text": F.when(F.col("text").isNotNull(), text)}
    if "n_chars" in docs.columns:
        new["own_n_chars"] = F.when(F.col("n_removed") > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("own_n_chars"))
    return _restored(found.withColumns(new), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    A passage is a run of at least ten words that items have too. Shorter items, even single words, occur
    in clean documents as well; they count only where they make up more than half of the document.
    Null and empty texts have no words and stay.
    """
    found = decontamination.find_passages(_apart(docs), read(spark, sf_dir, "benchmark"))
    passage = F.exists("hit_runs", lambda r: r["end"] - r["first"] >= decontamination.WINDOW)
    return _restored(found.where(~passage & (2 * decontamination.hit_words() <= F.col("n_words"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of bounded length.

    Null and empty texts give their end mark alone; a text longer than a sequence is cut into pieces.
    """
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read(spark, sf_dir, "documents"), fresh_path(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
