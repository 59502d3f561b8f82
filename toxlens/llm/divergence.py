"""How far the word use of each source departs from its language and from the other sources."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxlens.llm.words import text_blocks, texts_of
from toxlens.operators.components import stored

SCALE = 1_000_000_000
#: Added to each count, so that a term a source lacks keeps a small share.
SMOOTHING = 5
MAX_HELD, MAX_CELLS = 400_000, 2_000_000
#: ASCII letters in lower case and all non-ASCII bytes as they are, the rest as spaces.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def count_terms(batches):
    """Occurrences of each term and documents that hold it, per language and source, from parts of the documents."""
    terms, docs = defaultdict(Counter), defaultdict(Counter)

    def rows():
        for (lang, source), counts in terms.items():
            found = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()), pa.array(found).cast(pa.string()),
                 pa.array(counts.values(), pa.int64()), pa.array(map(docs[lang, source].__getitem__, found), pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        terms.clear()
        docs.clear()

    for batch in batches:
        for block in text_blocks(batch):
            for lang, source, text in zip(block.column("lang").to_pylist(), block.column("source").to_pylist(), texts_of(block)):
                words = text.translate(FOLD).split()
                if words:
                    terms[lang, source].update(words)
                    docs[lang, source].update(set(words))
            if sum(map(len, terms.values())) > MAX_HELD:
                yield from rows()
    yield from rows()


def share(n: str, size: str) -> Column:
    """The smoothed share of a term with ``n`` occurrences among ``size``, in billionths, from exact whole numbers."""
    return F.expr(f"1 + {SCALE}BD * cast({n} + {SMOOTHING} as decimal(20, 0)) div cast({size} + {SMOOTHING} * terms as decimal(20, 0))")


def summed_differences(batches):
    """Sums of the differences in share over blocks of terms, for each two sources of a language.

    Each row holds one term's counts by source and the sizes of all the sources.
    """
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in pc.unique(batch.column("lang")):
            own = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
            sources = own.column("sizes")[0].as_py()
            sizes = np.array([s["size"] for s in sources], object) + SMOOTHING * own.column("terms")[0].as_py()
            names = pa.array([s["source"] for s in sources], pa.string())
            step = max(1, MAX_CELLS // len(sources))
            for start in range(0, len(own), step):
                part = own.column("counts").slice(start, step).combine_chunks()
                where = pc.list_parent_indices(part).to_numpy()
                flat = part.flatten()
                counts = np.zeros((len(part), len(sources)), np.int64)
                counts[where, pc.index_in(flat.field("source"), names).to_numpy()] = flat.field("n").to_numpy()
                if counts.max() + SMOOTHING > (1 << 62) // SCALE:
                    counts = counts.astype(object)
                else:
                    sizes = sizes.astype(np.int64)
                shares = (1 + SCALE * (counts + SMOOTHING) // sizes).astype(np.int64)
                for i, source in enumerate(sources):
                    value = np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(names)), pa.array([source["source"]] * len(names)),
                                                      names, pa.array(value)], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the term shares of each source with its language and with the language's other sources.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case; a
    language keeps those in at least ``min_docs`` of its documents. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` an item is
    another source and the value the summed difference of the shares of all kept
    terms. In part ``term`` an item is a term that the source uses more than its
    language does, and the value by how much; the ``top`` highest are returned.
    Ties go to the lower item in UTF-8 order. Shares are whole billionths.

    The difference of a term depends only on its count in the source and in the
    language. So terms are grouped into cells of equal counts, the cells are
    ranked by how many terms stand before them, and only the terms of the
    leading cells are looked up.

    Null texts, languages and sources count as empty strings. A source without
    terms is compared as well. A language without kept terms gives pairs with 0.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).alias("text"))
    counts = docs.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_docs), "kept_terms")
    seen = kept.select("lang", "term", "total", F.inline("counts"))
    sizes = seen.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    groups = stored(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                    .fillna(0, ["size", "terms", "lang_size"]), "source_sizes")

    by_group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    cells = seen.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("held")).join(groups, ["lang", "source"])
    cells = cells.select("lang", "source", "n", "total", "held", (share("n", "size") - share("total", "lang_size")).alias("value"))
    cells = cells.where(F.col("value") > 0)
    values = cells.groupBy("lang", "source", "value").agg(F.sum("held").alias("held"))
    values = values.withColumn("nth", F.row_number().over(by_group)).where(F.col("nth") <= top)
    before = F.coalesce(F.sum("held").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    leading = values.select("lang", "source", "value", before.alias("before")).where(F.col("before") < top)
    terms = seen.join(cells.join(leading, ["lang", "source", "value"]).drop("held"), ["lang", "source", "n", "total"])
    place = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    terms = terms.withColumn("place", place).where(F.col("place") <= top).withColumn("rank", F.col("before") + F.col("place"))
    terms = terms.where(F.col("rank") <= top).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                     "value", F.col("rank").cast("int").alias("rank"))

    all_sizes = groups.groupBy("lang", "terms").agg(F.collect_list(F.struct("source", "size")).alias("sizes"))
    sums = (kept.select("lang", "counts").join(all_sizes, "lang")
            .mapInArrow(summed_differences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return terms.union(pairs.withColumn("rank", F.row_number().over(by_group.orderBy(F.desc("value"), "item"))))


#: The same rows of a folder's documents, with 30 documents a term and 50 ranks.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
w AS (SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
v AS (SELECT lang, count(*) AS v FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM w JOIN k USING (lang, term) GROUP BY ALL),
f AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n FROM g JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p
      FROM f JOIN v USING (lang)),
l AS (SELECT lang, term, sum(n) AS n FROM f GROUP BY ALL),
q AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang) + 5 * v) AS q FROM l JOIN v USING (lang)),
s AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value FROM p a JOIN p b USING (lang, term) GROUP BY ALL),
r AS (SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(value, 0) AS value
      FROM g JOIN g o ON g.lang = o.lang AND g.source <> o.source
      LEFT JOIN s ON s.lang = g.lang AND s.source = g.source AND s.item = o.source
      UNION ALL SELECT lang, source, 'term', term, p - q FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM r QUALIFY part = 'pair' OR rank <= 50"""
