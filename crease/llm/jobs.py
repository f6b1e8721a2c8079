"""Corpus jobs: each takes a session and a folder of Parquet tables and returns its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import quality_model, secret_scan, toxicity
from crease.llm import quality_rules as rules
from crease.llm.bpe_trie import encode_and_decode
from crease.llm.copied_passages import remove_copied
from crease.llm.embedding_groups import group_embeddings
from crease.llm.lexical_search import search
from crease.llm.near_duplicates import near_duplicates
from crease.llm.packing import pack_documents
from crease.llm.repeated_text import remove_repeated
from crease.llm.source_divergence import source_divergence
from crease.llm.tables import fold, read_table
from crease.llm.text_stats import COUNTS
from crease.llm.tokenizer_files import tokenizer_file


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    judged = rules.apply_rules(docs, rules.learn_rules(docs, labels))
    return judged.select("row.doc_id", *COUNTS, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.learn_toxicity(docs, labels, where=~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    trees = quality_model.learn_quality(docs, labels, where=~held_out)
    return quality_model.score_quality(docs, trees).select(
        F.col("row.doc_id").alias("doc_id"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    ).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    return group_embeddings(read_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string in the documents that looks like a credential, judged; the string itself is only shown as a digest."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "position", F.substring("value", F.lit(1), F.least(F.lit(4), F.floor(F.col("length") / 4)).cast("int")).alias("starts_with"), F.col("length").cast("int").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), F.round("probability", 4).alias("probability"), "secret",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False).drop("ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    coded = encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"), texts=False)
    return coded.select("doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated(docs, with_text=False).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the terms of each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of each source departs from other sources and from its language."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages that an earlier one has too."""
    return remove_copied(read_table(spark, data_dir, "documents"), with_text=False)
