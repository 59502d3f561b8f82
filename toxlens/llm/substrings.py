"""Removal of word passages that occur earlier in the corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.llm.sketch import MAX_BITS, MIN_BITS, may_repeat, merged_sketch
from toxlens.llm.words import WordHasher, mixed, text_blocks, texts_of, windows_of_texts

#: Text that one task counts into its sketch, so that tasks stay short as the corpus grows.
SKETCH_BYTES = 4 << 30


def keyed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One value for each window hash within a text."""
    return mixed(hashes ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA24BAED4963EE407))


def first_of_each(keys: np.ndarray) -> np.ndarray:
    """True where a value occurs for the first time."""
    out = np.zeros(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = True
    return out


def remove_repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove words covered by a window of ``width`` words that starts earlier elsewhere.

    Earlier means in a document with a smaller id, or at an earlier word of the
    same document. Words are runs of characters other than ASCII white space.
    Returns the id, ``kept_text`` (kept words joined by one space), ``n_words``
    and ``n_removed``.

    A count-min sketch of each partition, merged into one, overestimates how
    often each window occurs. A second pass groups the windows estimated as
    repeated exactly; a window that occurs once at most costs nothing more
    unless the sketch overestimates it. Each document then gets back the
    windows it holds first, and all its other repeated ones go. The sketch
    grows with the text up to 64 MB; beyond that more windows take the exact
    way, and results stay the same.

    A null or empty text has no words. A text with fewer words than a window
    keeps them all. Rows with the same id count as one document for the order,
    so copies under one id keep their words. Rows with a null id are returned
    whole and never count as earlier.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, size // 2 // 16 * 16))

    def hashes_of(batch):
        hasher = hashes_of.__dict__.setdefault("hasher", WordHasher())
        for block in text_blocks(batch):
            yield windows_of_texts(*hasher(texts_of(block)), width)[0]

    tasks = max(spark.sparkContext.defaultParallelism, size // SKETCH_BYTES)
    sketch = spark.sparkContext.broadcast(merged_sketch(docs.select("text"), hashes_of, bits, tasks))

    def repeated(hasher, texts):
        words, counts = hasher(texts)
        hashes, text, start = windows_of_texts(words, counts, width)
        again = may_repeat(sketch.value, hashes, bits)
        return counts, hashes[again], text[again], start[again]

    def candidates(batches):
        hasher = WordHasher()
        for batch in batches:
            for block in text_blocks(batch):
                _, hashes, text, _ = repeated(hasher, texts_of(block))
                once = first_of_each(keyed(hashes, text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[once].view(np.int64)), block.column("id").take(pa.array(text[once]))],
                    ["window", "id"])

    id_type = docs.schema["id"].dataType
    windows = docs.where(F.col("id").isNotNull()).mapInArrow(candidates, T.StructType([
        T.StructField("window", T.LongType()), T.StructField("id", id_type)]))
    held_first = (windows.groupBy("window").agg(F.min("id").alias("id"))
                  .groupBy(F.col("id").alias("owner")).agg(F.collect_list("window").alias("first")))

    def strip(batches):
        hasher = WordHasher()
        for batch in batches:
            for block in text_blocks(batch):
                texts, first = texts_of(block), block.column("first")
                counts, hashes, text, start = repeated(hasher, texts)
                keys = keyed(hashes, text)
                lengths = first.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                own = keyed(first.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
                            np.repeat(np.arange(len(texts)), lengths))
                has_id = block.column("id").is_valid().to_numpy(zero_copy_only=False)
                gone = ~(np.isin(keys, own) & first_of_each(keys)) & has_id[text]
                offsets = np.cumsum(counts) - counts
                begins = np.sort(offsets[text[gone]] + start[gone])
                cover = np.zeros(int(counts.sum()) + 1, np.int64)
                np.add.at(cover, begins, 1)
                np.add.at(cover, begins + width, -1)
                keep = np.cumsum(cover[:-1]) == 0
                kept = [b" ".join(compress(t.split(), keep[o:o + n].tolist()) if not keep[o:o + n].all() else t.split())
                        for t, o, n in zip(texts, offsets, counts)]
                removed = counts - np.diff(np.concatenate([[0], np.cumsum(keep)])[np.append(offsets, len(keep))])
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.int64())], ["id", "kept_text", "n_words", "n_removed"])

    joined = docs.join(held_first, F.col("id") == F.col("owner"), "left").select("id", "text", "first")
    return joined.mapInArrow(strip, T.StructType([
        T.StructField("id", id_type), T.StructField("kept_text", T.StringType()),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    ).withColumnRenamed("id", id_col)
