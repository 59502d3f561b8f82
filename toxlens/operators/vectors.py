"""MLlib feature vectors that equal the relational TF-IDF.

The iterative models need ``VectorUDT`` columns. These are built in the JVM
from the fitted vocabulary: a ``CountVectorizerModel`` over the same term
list (index = the term's idx), an ``ElementwiseProduct`` with the idf, and
an L2 ``Normalizer`` — the same numbers as ``operators.tfidf`` in vector
form. The vocabulary reaches the driver as a term list; a linear model keeps
one coefficient per term on the driver anyway, so this is the model's own
size, not the data's.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.functions.text import tfidf_terms

# Training rows per partition handed to an iterative MLlib solver. Every
# solver iteration runs one task per partition, so partitions much smaller
# than this spend more time being scheduled than computing.
SOLVER_ROWS_PER_PARTITION = 200_000


def solver_input(df: DataFrame, n_rows: int) -> DataFrame:
    """``df`` merged, without a shuffle, into about one partition per
    SOLVER_ROWS_PER_PARTITION rows; never more partitions than it has.

    ``df`` should be persisted: the merge then reads the stored partitions
    instead of narrowing the job that computes them.
    """
    return df.coalesce(max(1, math.ceil(n_rows / SOLVER_ROWS_PER_PARTITION)))


def vocabulary_lists(vocab: DataFrame) -> tuple[list[str], list[float]]:
    """Terms and idf in idx order, fetched as columns. A linear model keeps one
    coefficient per term, so this is of the size of the model itself."""
    columns = vocab.select("idx", "term", F.col("idf").cast("double").alias("idf")).orderBy("idx").toArrow()
    return columns["term"].to_pylist(), columns["idf"].to_pylist()


class TfidfVectorizer:
    """Transforms a text column into L2-normalised TF-IDF vectors."""

    def __init__(self, terms: list[str], idf: list[float], binary: bool = False):
        self.terms, self.idf = terms, idf
        self._counts = CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="_tf", binary=binary)
        self._scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
        self._norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol="features")

    @classmethod
    def from_vocabulary(cls, vocab: DataFrame) -> "TfidfVectorizer":
        return cls(*vocabulary_lists(vocab))

    def transform(self, df: DataFrame, text: str = "comment_text") -> DataFrame:
        out = df.withColumn("_terms", F.coalesce(tfidf_terms(text), F.array().cast("array<string>")))
        out = self._norm.transform(self._scale.transform(self._counts.transform(out)))
        return out.drop("_terms", "_tf", "_tfidf")


def bag_of_words(df: DataFrame, tokens: str, vocabulary: list[str], out: str = "features") -> DataFrame:
    """0/1 vectors over a fixed vocabulary; unknown tokens are ignored."""
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens, outputCol=out, binary=True)
    return model.transform(df)
