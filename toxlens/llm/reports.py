"""The corpus operators applied to the tables of a folder.

Each report takes the session and a folder of parquet tables and covers every
row. Long outputs such as kept texts or token ids are given as SHA-256 digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.llm.benchmarks import benchmark_hits, is_contaminated
from toxlens.llm.bpe import encode_texts
from toxlens.llm.divergence import source_divergence
from toxlens.llm.language import fit_language_model, identify_language
from toxlens.llm.lines import remove_boilerplate_lines
from toxlens.llm.simhash import simhash_groups
from toxlens.llm.substrings import remove_repeated_passages
from toxlens.llm.token_counts import count_tokens
from toxlens.llm.toxicity import fit_toxicity, score_toxicity
from toxlens.llm.vectors import near_duplicate_vectors

TOKENIZER = "word_bpe_49k.json"
BUDGET_TOKENIZER, MAX_TOKENS = "byte_bpe_50k.json", 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A fixed part number of each document, for held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words left after removing 20-word passages that occur earlier."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language and the probability of it, from a model fitted on two thirds of the documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(fold(3) != 1))
    found = identify_language(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text without the lines that its source repeats over its pages, and their number."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs, removed="n_lines_removed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words inside 13-word benchmark windows, the items they come from and the verdict."""
    hits = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), width=13)
    n_hit = F.size("hit_words").cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its links at a cosine of 0.9 or more and the group they form."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"), threshold=0.9)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number and digest of its token ids and the digest of the text decoded from them."""
    encoded = encode_texts(table(spark, data_dir, "documents"), tokenizer_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of documents linked within two bits."""
    groups = simhash_groups(table(spark, data_dir, "documents"), size=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic, from a model fitted on four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs.join(labels.where(fold(5) != 0), "doc_id")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer_file(BUDGET_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and language, the terms it favours and how far it is from each other source."""
    return source_divergence(table(spark, data_dir, "documents"))
