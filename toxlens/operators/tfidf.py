"""TF-IDF as relational operators over a long (doc, term) table.

The long form scales with the vocabulary and has an exact SQL statement:

* terms are the lower-cased text's maximal runs of two or more letters,
  digits or underscores;
* ``idf = ln((1 + n) / (1 + df)) + 1`` over the n fitted documents;
* ``weight = count * idf`` divided by the row's L2 norm; unseen terms drop.

Plan shape: documents arrive hash-partitioned by their key (deduplication
shuffles on it), and the per-document norm reuses that partitioning. Terms
are counted within their document's row. Only document frequencies
shuffle by term, after map-side partial counting. The fitted vocabulary is
broadcast when its size is checked to be small; beyond that the join
shuffles and AQE splits hot terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from toxlens.functions.text import tfidf_terms
from toxlens.operators.ranking import string_positions

# Largest vocabulary joined by broadcast (term, idx, idf rows).
BROADCAST_TERMS = 1_000_000


def doc_terms(docs: DataFrame, keys: list[str], text: str = "comment_text") -> DataFrame:
    """(keys..., term, count): occurrences of each term in each document.

    ``keys`` tell the documents apart. Each text's terms are sorted and counted within
    its row, so no task holds the terms of more than one document.
    """
    terms = docs.select(*keys, F.sort_array(tfidf_terms(text)).alias("_terms"))
    # A term ends where the next one differs; its count is the distance from the end before.
    ends = F.transform("_terms", lambda term, i: F.when(
        ~F.get("_terms", i + 1).eqNullSafe(term), F.struct(term.alias("term"), (i + 1).alias("end"))))
    ends = terms.select(*keys, F.filter(ends, lambda last: last.isNotNull()).alias("_ends"))
    counted = F.transform("_ends", lambda last, i: F.struct(
        last["term"].alias("term"), (last["end"] - F.coalesce(F.get("_ends", i - 1)["end"], F.lit(0))).cast("bigint").alias("count")))
    return ends.select(*keys, F.inline(counted))


def fit_vocabulary(docs: DataFrame, keys: list[str], text: str = "comment_text",
                   min_df: int = 1, n_docs: int | None = None) -> DataFrame:
    """(term, idx, df, idf) learnt from ``docs``; idx in code-point order.

    Every row of ``docs`` is a document, so replicated rows count in n and
    df. ``min_df`` drops rarer terms before indexing.
    """
    n = docs.count() if n_docs is None else n_docs
    dfs = (docs.select(F.explode(F.array_distinct(tfidf_terms(text))).alias("term")).groupBy("term")
           .agg(F.count(F.lit(1)).cast("bigint").alias("df")))
    if min_df > 1:
        dfs = dfs.where(F.col("df") >= min_df)
    idf = F.log((F.lit(1.0) + F.lit(float(n))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    # Persisted: the term count sizes the ranking buckets and the ranking
    # then reads the same terms again.
    vocab = dfs.withColumn("idf", idf).persist(StorageLevel.MEMORY_AND_DISK)
    return (string_positions(vocab, "term", "_pos", rows=vocab.count())
            .select("term", F.col("_pos").cast("int").alias("idx"), "df", "idf"))


def join_vocabulary(pairs: DataFrame, vocab: DataFrame, n_terms: int | None = None) -> DataFrame:
    """Inner join on term, broadcasting the vocabulary only when it is small."""
    n = vocab.count() if n_terms is None else n_terms
    side = F.broadcast(vocab) if n <= BROADCAST_TERMS else vocab
    return pairs.join(side, "term")


def transform(docs: DataFrame, keys: list[str], vocab: DataFrame, text: str = "comment_text",
              n_terms: int | None = None, carry: list[str] | None = None) -> DataFrame:
    """(keys..., carry..., term, idx, count, weight) for known terms.

    Documents with no known term give no rows.
    """
    carry = carry or []
    pairs = doc_terms(docs, keys + carry, text)
    known = join_vocabulary(pairs, vocab.select("term", "idx", "idf"), n_terms)
    raw = F.col("count") * F.col("idf")
    norm = F.sqrt(F.sum(raw * raw).over(Window.partitionBy(*keys)))
    return known.select(*keys, *carry, "term", "idx", "count", (raw / norm).alias("weight"))
