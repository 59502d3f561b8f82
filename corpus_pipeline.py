"""From raw documents to token ids: the corpus operators in a row.

``run`` applies the stages to the documents of a table folder. Each stage takes
the session, the documents so far and the folder; its result is stored in the
shared folder and read back as the documents of the next one. All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toxlens.llm.benchmarks import remove_contaminated
from toxlens.llm.bpe import encode_texts
from toxlens.llm.language import fit_language_model, keep_known_languages
from toxlens.llm.lines import remove_boilerplate_lines
from toxlens.llm.reports import table, tokenizer_file
from toxlens.llm.simhash import keep_one_of_each_group
from toxlens.operators.components import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_known_languages(docs, fit_language_model(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that a source repeats over its documents."""
    return remove_boilerplate_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs, size=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each remaining document."""
    return encode_texts(docs, tokenizer_file()).select("doc_id", "ids")


STAGES = [("language", known_language), ("boilerplate", without_boilerplate), ("near copies", without_near_copies),
          ("benchmarks", without_benchmarks), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that pass every stage."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
