"""Token counts of whole texts, with very long texts encoded in overlapping chunks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.llm.words import text_blocks, texts_of
from toxlens.operators.components import stored

MAX_MEMO = 400_000
#: A stretch ends before white space that follows a visible ASCII character.
STRETCH = re.compile(rb"(?s).*?(?:[!-~](?=[ \t\n\r])|\Z)")
BOUNDARIES = "array<struct<at: int, tokens: int>>"


class TokenCounter:
    """Counts tokens of a byte-level BPE tokenizer.

    Such a tokenizer first cuts a text into pieces, from left to right. No piece
    holds white space after another character, so a text may be cut there before
    encoding, and stretches that come again are counted once. What follows the
    start of a piece does not depend on what stands before it.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        split, added = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
                or parts["normalizer"] or parts["post_processor"]
                or any(a["lstrip"] or a["rstrip"] or a["single_word"] or re.search(r"\s", a["content"]) for a in added)):
            raise ValueError("only byte-level BPE without normalisation, prefix space or spaces in added tokens is supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Characters before the end of a chunk that may still change how it is cut.
        self.unsure = max([3, *(len(a["content"]) for a in added)]) + 2
        self.known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        split = [STRETCH.findall(t) for t in texts]
        if len(self.known) > MAX_MEMO:
            self.known = {}
        if new := list({s for stretches in split for s in stretches}.difference(self.known)):
            encoded = self.tokenizer.encode_batch_fast([s.decode() for s in new], add_special_tokens=False)
            self.known.update(zip(new, map(len, encoded)))
        return [sum(map(self.known.__getitem__, stretches)) for stretches in split]

    def measure(self, chunk: str, head: int, tail: int) -> tuple[int, list[tuple[int, int]], list[tuple[int, int]]]:
        """(tokens, starts of pieces in the first ``head`` characters, those in the last ``tail`` ones).

        A start of the first kind comes with the tokens before it, one of the
        second kind with those from it on. Positions count from where the overlap
        begins. Starts near the end, which more text could move, are left out.
        """
        encoding = self.tokenizer.encode(chunk, add_special_tokens=False)
        words, offsets, total, first = encoding.word_ids, encoding.offsets, len(encoding), len(chunk) - tail
        starts = [(offsets[k][0], k) for k in range(total) if k == 0 or words[k] != words[k - 1]]
        return (total, [x for x in starts if x[0] < head],
                [(at - first, total - k) for at, k in starts if first <= at <= len(chunk) - self.unsure])


def chunks(text: bytes, size: int, overlap: int) -> Iterator[tuple[bytes, int, int]]:
    """(chunk, characters shared with the chunk before, characters shared with the next one)."""
    def edge(at: int) -> int:
        while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at -= 1
        return min(at, len(text))

    def shared(end: int) -> int:
        return len(text[edge(end - overlap):edge(end)].decode())

    for start in range(0, max(1, len(text)), size):
        end, is_last = start + size, start + size >= len(text)
        yield (text[edge(start - overlap) if start else 0:edge(end)], shared(start) if start else 0, 0 if is_last else shared(end))


def spliced_counts(texts: DataFrame, counter_of, size: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of texts given as (key, text); null where two neighbouring chunks do not align.

    The chunks of a text are spread over the tasks. Where the pieces of two
    chunks start at the same place in their overlap, all later pieces agree, so
    the tokens after it in one chunk and before it in the other are taken off
    the sum. Rows with equal keys are encoded once.
    """
    def cut(batches):
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), texts_of(batch)):
                for nth, (chunk, head, tail) in enumerate(chunks(text, size, overlap)):
                    yield pa.RecordBatch.from_pydict({
                        "key": [key], "nth": pa.array([nth], pa.int32()), "chunk": [chunk.decode()],
                        "head": pa.array([head], pa.int32()), "tail": pa.array([tail], pa.int32())})

    def measure(batches):
        counter, kind = counter_of(), pa.list_(pa.struct([("at", pa.int32()), ("tokens", pa.int32())]))
        for batch in batches:
            for row in batch.to_pylist():
                total, before, after = counter.measure(row["chunk"], row["head"], row["tail"])
                seams, tokens, befores, afters = [row["nth"]], [total], [before], [None]
                if row["tail"]:
                    seams, tokens, befores, afters = [*seams, row["nth"] + 1], [total, 0], [before, None], [None, after]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["key"]] * len(seams)), pa.array(seams, pa.int32()), pa.array(tokens, pa.int64()),
                     pa.array([b and [dict(at=a, tokens=t) for a, t in b] for b in befores], kind),
                     pa.array([b and [dict(at=a, tokens=t) for a, t in b] for b in afters], kind)],
                    ["key", "seam", "tokens", "before", "after"])

    parts = texts.mapInArrow(cut, "key string, nth int, chunk string, head int, tail int")
    parts = parts.groupBy("key", "nth").agg(F.first(F.struct("chunk", "head", "tail")).alias("part")).select("key", "nth", "part.*")
    sides = parts.mapInArrow(measure, f"key string, seam int, tokens long, before {BOUNDARIES}, after {BOUNDARIES}")
    seams = sides.groupBy("key", "seam").agg(F.sum("tokens").alias("tokens"), F.max("before").alias("before"), F.max("after").alias("after"))
    after = F.map_from_entries("after")
    twice = F.get(F.filter(F.transform("before", lambda b: b["tokens"] + F.try_element_at(after, b["at"])), F.isnotnull), F.lit(0))
    seams = seams.select("key", F.when(F.col("seam") == 0, F.col("tokens")).otherwise(F.col("tokens") - twice).alias("tokens"))
    return seams.groupBy("key").agg(F.when(F.count("*") == F.count("tokens"), F.sum("tokens")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                 chunk_bytes: int = 1 << 16, overlap_bytes: int = 1 << 11) -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, without added special tokens.

    Strings of special tokens inside a text count as the tokenizers library
    treats them by default, as one token. Texts over ``chunk_bytes`` are encoded
    in chunks that overlap by ``overlap_bytes``. If two neighbours don't align, as
    in a text without spaces, the text is cut anew with chunks and overlaps eight times as
    long, at last into one. The result equals encoding the text in one go.

    A null text counts as empty. Rows that share an id each keep their own count.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    TokenCounter(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))

    def counter_of() -> TokenCounter:
        return TokenCounter(shared.value)

    def count(batches):
        counter = counter_of()
        for batch in batches:
            for block in text_blocks(batch):
                counted = pa.array(counter.count(texts_of(block)), pa.int64())
                yield pa.RecordBatch.from_arrays([block.column("id"), block.column("n_bytes"), counted], ["id", "n_bytes", "n_tokens"])

    is_long = F.col("n_bytes") > chunk_bytes
    short = docs.where(~is_long).mapInArrow(count, T.StructType([
        docs.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]))
    long = docs.where(is_long).withColumn("key", F.sha2("text", 256))
    texts, found = long.select("key", "text"), None
    while True:
        spliced = stored(spliced_counts(texts, counter_of, chunk_bytes, overlap_bytes), "long_text_tokens")
        found = spliced.dropna() if found is None else found.union(spliced.dropna())
        open_ = spliced.where(F.col("n_tokens").isNull()).select("key")
        if open_.isEmpty():
            break
        texts, chunk_bytes, overlap_bytes = texts.join(open_, "key", "left_semi"), 8 * chunk_bytes, 8 * overlap_bytes
    return short.union(long.join(found, "key").select("id", "n_bytes", "n_tokens")).withColumnRenamed("id", doc_id)
