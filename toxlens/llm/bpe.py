"""Byte-pair encoding and decoding with a public tokenizer's file."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.llm.words import text_blocks, texts_of

#: Stretches and pieces of words whose ids are kept.
MAX_MEMO, MAX_PIECES = 200_000, 500_000
#: White space outside ASCII, as in a regular expression's set.
WIDE_SPACES = "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class PairMerger:
    """Applies a vocabulary's merges to many words at once.

    An index maps each pair of neighbouring symbols, known by its rank, to all
    its positions. The pair of the lowest rank is merged everywhere it stands,
    and only the lists of the pairs beside those places change.
    """

    def __init__(self, model: dict) -> None:
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.size = max(ids.values()) + 1
        self.ranks = {a * self.size + b: rank for rank, (a, b, _) in enumerate(self.pairs)}
        self.keys = np.array(sorted(self.ranks), np.int64)
        self.rank_of_key = np.array([self.ranks[k] for k in self.keys.tolist()], np.int64)
        letters = [c for c in ids if len(c) == 1]
        self.inner, self.final = np.full((2, max(map(ord, letters)) + 1), -1, np.int64)
        for c in letters:
            self.inner[ord(c)], self.final[ord(c)] = ids[c], ids[c + suffix]

    def occurrences(self, symbols: np.ndarray, last: np.ndarray) -> dict[int, list[int]]:
        """The positions of every pair that can be merged, by rank in ascending order."""
        pairs = symbols[:-1] * self.size + symbols[1:]
        key = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = self.keys[key] == pairs
        known[last[:-1]] = False
        at = np.flatnonzero(known)
        rank = self.rank_of_key[key[at]]
        order = np.argsort(rank, kind="stable")
        ranks, first = np.unique(rank[order], return_index=True)
        at, edges = at[order].tolist(), [*first.tolist(), len(at)]
        return {r: at[i:j] for r, i, j in zip(ranks.tolist(), edges, edges[1:])}

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each); no word is empty."""
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        last = ends - 1
        symbols = self.inner[points]
        symbols[last] = self.final[points[last]]
        where = self.occurrences(symbols, last)
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        after[last], before[0], before[ends[:-1]] = -1, -1, -1
        symbol, after, before, ranks = symbols.tolist(), after.tolist(), before.tolist(), list(where)
        rank_of, size = self.ranks.get, self.size
        while ranks:
            rank = heappop(ranks)
            (a, b, merged), wait = self.pairs[rank], 0
            for i in sorted(where.pop(rank)):
                j = after[i]
                if j < 0 or symbol[i] != a or symbol[j] != b:
                    continue  # a neighbouring merge took one of the two
                if i < wait:
                    where.setdefault(rank, []).append(i)
                    continue
                right = after[j]
                symbol[i], symbol[j], after[i] = merged, -1, right
                if right >= 0:
                    before[right] = i
                for at in (before[i], i):
                    if at < 0 or after[at] < 0:
                        continue
                    new = rank_of(symbol[at] * size + symbol[after[at]])
                    if new is None:
                        continue
                    if new in where:
                        where[new].append(at)
                    else:
                        where[new] = [at]
                        if new != rank:
                            heappush(ranks, new)
                    if new < rank:
                        wait = int(ends[np.searchsorted(ends, i, side="right")])  # the rest of this word comes after it
            if rank in where:
                heappush(ranks, rank)
        symbols = np.array(symbol, np.int32)
        left = symbols >= 0
        return symbols[left], np.add.reduceat(left, ends - np.diff(ends, prepend=0), dtype=np.int64)


class Memo:
    """Ids of strings that have been encoded before."""

    def __init__(self) -> None:
        self.known: dict = {}
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def add(self, keys: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def look_up(self, keys: list) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all keys, number of ids of each)."""
        at = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        lengths = self.starts[at + 1] - self.starts[at]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[at] - before, lengths) + np.arange(lengths.sum())], lengths


class BpeCodec:
    """Encodes blocks of texts and decodes ids, as the tokenizer's own library does.

    Merges never cross white space, so each distinct stretch between spaces is
    encoded once and its ids are looked up from then on. New stretches are mostly
    made of known pieces, such as a word and a comma, so the ids of pieces are kept
    as well. A memo starts afresh when full. The library supplies only the file's
    normalisation and split pattern.
    """

    def __init__(self, definition: str) -> None:
        spec, library = json.loads(definition), Tokenizer.from_str(definition)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if spec["decoder"] or any(" " in t["content"] or t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"]
                                  for t in spec["added_tokens"]):
            raise ValueError("only tokenizers without a decoder and with plain added tokens are supported")
        longest = sorted(self.added, key=len, reverse=True)
        self.breaks = re.compile("(" + "|".join(map(re.escape, longest)) + f")|[{WIDE_SPACES}]+" if longest else f"[{WIDE_SPACES}]+")
        self.merge = PairMerger(spec["model"])
        self.tokens = [b""] * (max([*spec["model"]["vocab"].values(), *self.added.values()]) + 1)
        for token, number in (spec["model"]["vocab"] | self.added).items():
            self.tokens[number] = token.encode()
        self.stretches, self.pieces = Memo(), Memo()

    def learn(self, stretches: list[bytes]) -> None:
        """Encode new stretches together and add them to the memo."""
        text, owner, added = b" ".join(stretches).decode(), np.arange(len(stretches)), {}
        if self.breaks.search(text):
            words, owner = [], []
            for number, stretch in enumerate(text.split(" ")):
                for word in self.breaks.split(stretch):
                    if word:
                        if word in self.added:
                            added[len(words)] = self.added[word]
                            word = "a"  # holds the place of one id
                        words.append(word)
                        owner.append(number)
            text = " ".join(words)
        text = self.normalise(text)
        split = self.split(text)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        word = np.searchsorted(spaces, np.fromiter((start for _, (start, _) in split), np.int64, len(split)))
        pieces = [piece for piece, _ in split]
        if len(self.pieces.known) > MAX_PIECES:
            self.pieces = Memo()
        new = list(set(pieces).difference(self.pieces.known))
        self.pieces.add(new, *self.merge(new))
        ids, counts = self.pieces.look_up(pieces)
        if added:
            first = np.cumsum(counts) - counts
            ids[first[np.searchsorted(word, list(added))]] = list(added.values())
        lengths = np.bincount(np.array(owner, np.int64)[word], counts, len(stretches)).astype(np.int64)
        self.stretches.add(stretches, ids, lengths)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, where each text's ids start, and the end)."""
        split = [t.split() for t in texts]
        words = list(chain.from_iterable(split))
        if len(self.stretches.known) > MAX_MEMO:
            self.stretches = Memo()
        if new := set(words).difference(self.stretches.known):
            self.learn(list(new))
        ids, lengths = self.stretches.look_up(words)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.concatenate([[0], np.cumsum([len(w) for w in split], dtype=np.int64)])]

    def decode(self, ids: np.ndarray) -> bytes:
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def codec_of(definition: str) -> BpeCodec:
    """The codec of a Python worker, with what it has seen in earlier tasks."""
    return BpeCodec(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text and the text decoded from them.

    Returns the id, ``ids`` and ``decoded``. Special tokens that a text spells
    out are encoded as such and stay in the decoded text; none are added. A null
    text counts as empty and has no ids. ``tokenizer_file`` is read once, where
    the job is started, and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def encode(batches):
        codec = codec_of(definition.value)
        for batch in batches:
            for block in text_blocks(batch, max_bytes=1_000_000):
                ids, starts = codec.encode(texts_of(block))
                decoded = [codec.decode(ids[a:b]) for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.ListArray.from_arrays(starts.astype(np.int32), ids),
                     pa.array(decoded, pa.binary()).cast(pa.string())], ["id", "ids", "decoded"])

    return docs.mapInArrow(encode, T.StructType([
        docs.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    ).withColumnRenamed("id", doc_id)
