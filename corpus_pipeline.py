"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the stored tables, and returns
what it keeps.  :func:`run` writes every stage's result to the shared checkpoint folder and
reads it again for the next, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.llm import line_dedup, links, packing, simhash, toxicity
from cleanfold.llm.byte_bpe import tokenizer_file
from cleanfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, learned from the labels of the stored documents."""
    model = toxicity.fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    score = links.fresh_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, name=score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go.

    ``n_chars`` follows the text where it changed.
    """
    removed = links.fresh_name(docs, "removed_lines")
    kept = line_dedup.drop_repeated_runs(docs, removed=removed).where((F.col(removed) == 0) | F.col("text").rlike(r"(?U)\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col(removed) > 0, length).otherwise(F.col("n_chars")))
    return kept.drop(removed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group whose fingerprints of 3-word shingles are within 3 bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=2048)


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("near-duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = links.stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
