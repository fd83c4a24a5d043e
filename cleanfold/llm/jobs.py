"""Corpus jobs over a folder of stored tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.llm import (filter_audit, line_dedup, packing, segmentation, sharding, simhash, substring_dedup, token_counts,
                           token_store, top_k, toxicity, vector_dedup, whitening)
from cleanfold.llm.byte_bpe import tokenizer_file
from cleanfold.session import scratch_path
from cleanfold.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash group of every document: texts whose 3-word shingle fingerprints differ in at most 3 bits."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, distance=3)


def documents_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"), limit=4096)
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embeddings_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector, over components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.when(finite, steps).alias("embedding"))
    found = top_k.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of the documents; the rest are held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return (toxicity.with_toxicity(docs, model, name="score")
            .select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def documents_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The two best segmentations of every document, and whether the best one decodes to the document's text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    best = (segmentation.with_segmentations(docs, model, n_best=2)
            .select("doc_id", "text", F.col("segmentations")[0].alias("best"), F.get("segmentations", F.lit(1)).alias("next"))
            .withColumn("ids", F.col("best.ids")))
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return (segmentation.with_decoded(best, model)
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
                    F.col("best.score").alias("score"), F.col("next.score").alias("next_score"),
                    F.crc32("next.ids").alias("next_ids_crc32"), same.alias("decodes_to_text")))


def documents_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The one of 64 shards that each document belongs to."""
    return sharding.with_shards(read_table(spark, folder, "documents").select("doc_id"), SHARDS)


def documents_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as binary shards, and list every document as read back from them."""
    store = scratch_path(spark, "token_store")
    token_store.write_token_store(read_table(spark, folder, "documents"), store, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return (token_store.read_token_store(spark, store)
            .select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that occurred in an earlier one."""
    return line_dedup.drop_repeated_runs(read_table(spark, folder, "documents").select("doc_id", "text"))


def embeddings_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every vector to others of its label with a cosine of at least 0.93, and the group they connect."""
    return vector_dedup.vector_links(read_table(spark, folder, "embeddings"), cosine=0.93)


def documents_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in each of their 120 orders, and what that costs in good documents."""
    flags = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return filter_audit.filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                                            filter_audit.text_failures(), repeated="E", flags=flags)


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding in steps of 1/64, and how well whitening worked."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000)
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    whitened, fit = whitening.whiten(vectors, n_components=32)
    n, explained, error = fit or (0, [], 0.0)
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in 20 words that occurred before, and a digest of the words kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (substring_dedup.drop_repeated_spans(docs, span_words=20)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
