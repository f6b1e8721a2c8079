"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage's result is written as
Parquet and read back, so a lost executor never sends work back beyond it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.near_duplicates import keep_representatives
from crease.llm.packing import pack_documents
from crease.llm.quality_rules import keep_good
from crease.llm.repeated_text import remove_repeated
from crease.llm.secret_scan import mask_secrets
from crease.llm.tables import read_table, stored
from crease.llm.tokenizer_files import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_representatives(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long strings that occur more than once out of the texts."""
    left = remove_repeated(docs).select("row", "kept_text")
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return left.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in the folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
