"""Detection and removal of documents that hold benchmark passages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxlens.operators.components import stored


BROADCAST_BYTES = 64 << 20


def normalised_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    spaced = F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(F.length(spaced) > 0, F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))


def run_of(span: int) -> tuple[int, int]:
    """(words of a run, step between runs): any ``span`` words of a text hold a whole run."""
    size = (span + 1) // 2
    return size, span - size + 1


def gram(words: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(size)])


def text_runs(words: Column, span: int) -> Column:
    """The runs of a text, each with the words of all windows of ``span`` words that hold it."""
    size, step = run_of(span)
    last = F.size(words) - size

    def run(start: Column) -> Column:
        first = F.greatest(start + (size - span), F.lit(0))
        return F.struct(F.lit(span).alias("span"), gram(words, start, size).alias("gram"), start.alias("start"), first.alias("first"),
                        F.slice(words, first + 1, F.lit(2 * span - size)).alias("around"))
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last, F.lit(step)), run))


def item_runs(words: Column, span: int) -> Column:
    """All runs of an item's words, at every word."""
    size, _ = run_of(span)
    return F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda at: F.struct(gram(words, at, size).alias("gram"), at.alias("at")))


def window_starts() -> Column:
    """Where in the document the item's windows around a shared run occur, after comparing every word."""
    size = F.floor((F.col("span") + 1) / 2).cast("int")
    earliest = F.greatest(F.col("at") + size - F.col("span"), F.lit(0))
    latest = F.least(F.col("at"), F.size("item_words") - F.col("span"))
    offset = F.col("start") - F.col("at")

    def same(begin: Column) -> Column:
        return F.forall(F.sequence(F.lit(0), F.col("span") - 1), lambda k: F.coalesce(
            F.get("around", begin + offset - F.col("first") + k) == F.get("item_words", begin + k), F.lit(False)))
    starts = F.when(earliest <= latest, F.sequence(earliest, latest))
    return F.transform(F.filter(starts, same), lambda begin: begin + offset)


def pieces(words: Column, span: Column, width: int) -> Column:
    """The words in pieces of up to ``4 * width`` windows; each window of ``span`` words lies whole in one piece."""
    step = 4 * width
    starts = F.sequence(F.lit(0), F.size(words) - span, F.lit(step))
    return F.transform(starts, lambda i: F.slice(words, i + 1, step + width - 1))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 13, doc_id: str = "doc_id",
                   text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document that lie inside a word window of a benchmark item.

    A window is ``width`` consecutive words of an item; a shorter item is one
    window, an item without words none. Returns the document id, ``n_words``,
    ``hit_words`` (positions inside any occurrence of a window, sorted) and
    ``items`` (distinct ids of items with an occurring window, sorted as strings).

    Any occurrence of a window covers one run of half its words that starts at
    a multiple of a fixed step, so only those runs of a document are hashed and
    looked up among all runs of the items. That look-up can only report too
    much: each hit is then compared word by word where it is found. A run carries
    the few words around it, never the whole text, and one scan serves windows of
    all lengths. The item runs are broadcast in blocks of about
    ``BROADCAST_BYTES``; more benchmark text means more scans, not more memory.
    Item runs carry words too, so long items are cut into pieces first.

    Null texts have no words. Items with a null id mark words but are not
    listed. Rows that share a document id share their hits.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), normalised_words(F.col(item_text)).alias("item_words"))
    items = items.where(F.size("item_words") > 0).withColumn("span", F.least(F.size("item_words"), F.lit(width)))
    items = stored(items.select("item", "span", F.explode(pieces(F.col("item_words"), F.col("span"), width)).alias("item_words"))
                   .distinct(), "benchmark_items")
    n = F.size("item_words").cast("long")
    spans = [r.span for r in items.select("span").distinct().orderBy("span").collect()]
    blocks = (items.agg(F.sum(n * (32 * n + 64))).first()[0] or 0) // BROADCAST_BYTES + 1
    words = docs.select("doc", normalised_words(F.col("body")).alias("words"))
    runs = words.select("doc", F.inline(F.concat(*[F.coalesce(text_runs(F.col("words"), span), F.array()) for span in spans]))) if spans else None
    found = None
    for block in range(blocks if spans else 0):
        own = items.where(F.pmod(F.xxhash64("item", "item_words"), F.lit(blocks)) == block)
        by_span = F.coalesce(*[F.when(F.col("span") == span, item_runs(F.col("item_words"), span)) for span in spans])
        known = own.select("item", "item_words", F.col("span").alias("item_span"), F.inline(by_span))
        hits = runs.join(F.broadcast(known.withColumnRenamed("gram", "item_gram")), (F.col("gram") == F.col("item_gram")) & (F.col("span") == F.col("item_span")))
        hits = hits.select("doc", "item", "span", F.explode(window_starts()).alias("start"))
        found = hits if found is None else found.union(hits)
    counted = words.select("doc", F.size("words").cast("long").alias("n_words"))
    if found is None:
        return counted.select(F.col("doc").alias(doc_id), "n_words", F.array().cast("array<int>").alias("hit_words"),
                              F.array().cast("array<string>").alias("items"))
    found = found.groupBy("doc", "start", "span").agg(F.collect_set("item").alias("items"))
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "span")), lambda w: F.sequence(w["start"], w["start"] + w["span"] - 1)))
    found = found.groupBy(F.col("doc").alias("hit_doc")).agg(
        F.array_sort(F.array_distinct(covered)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return counted.join(found, F.col("doc").eqNullSafe(F.col("hit_doc")), "left").select(
        F.col("doc").alias(doc_id), "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """True if at least one word in ``share`` lies inside a benchmark window."""
    return (n_hit > 0) & (n_hit * share >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """Drop documents of which benchmark windows make up a twentieth or more; keep all columns."""
    doc_id = columns.get("doc_id", "doc_id")
    hits = benchmark_hits(docs, benchmark, **columns)
    bad = hits.where(is_contaminated(F.size("hit_words"), F.col("n_words"))).select(F.col(doc_id).alias("bad_id"))
    bad = stored(bad.distinct(), "contaminated")
    kept = docs.select(F.struct("*").alias("doc")).join(bad, F.col(f"doc.{doc_id}").eqNullSafe(F.col("bad_id")), "left_anti")
    return kept.select("doc.*")
