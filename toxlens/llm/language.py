"""Language identification from known words, with character n-grams for the rest."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.llm.samples import labelled_sample
from toxlens.llm.words import text_blocks, texts_of
from toxlens.operators.components import stored

UNKNOWN = "und"
LONGEST_GRAM = 5
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
MAX_MEMO = 200_000


def words_in(text: bytes) -> list[str]:
    return WORD.findall(text.decode().lower())


def grams_in(word: str, size: int) -> list[str]:
    """Character runs of the word between markers for its start and end."""
    framed = f"^{word}$"
    return [framed[i:i + size] for i in range(len(framed) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies of words and character n-grams, one column per language.

    Keys are held as one string with a line each, in the order of the rows, so
    that a worker that keeps the model between tasks keeps little memory.
    """

    languages: list[str]
    words: str = ""
    word_logs: np.ndarray = field(default_factory=lambda: np.empty((0, 0), np.float32))
    grams: str = ""
    gram_logs: np.ndarray = field(default_factory=lambda: np.empty((0, 0), np.float32))


def relative_logs(counts: DataFrame, key: str, languages: list[str], size_of: Callable[[str], int]) -> tuple[str, np.ndarray]:
    """All keys, a line each, with their log frequency in each language.

    A key counts with its share of a language's total for keys of its size, so
    that languages with more text have no advantage. Half a count in the text of
    all languages is added to each share. This floor is the same for every
    language, so one with little text does not win the words it has never seen.
    """
    rows = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")).toArrow()
    keys, column = rows.column(key).to_pylist(), {x: i for i, x in enumerate(languages)}
    found = np.zeros((len(keys), len(languages)), np.float32)
    for row, by in zip(found, rows.column("by").to_pylist()):
        for lang, n in by:
            row[column[lang]] = n
    sizes = np.fromiter(map(size_of, keys), np.int64, len(keys))
    for size in np.unique(sizes):
        own = sizes == size
        total = np.maximum(found[own].sum(axis=0, dtype=float), 1)
        found[own] = np.log(found[own] / total + .5 / total.sum())
    return "\n".join(keys), found


def fit_language_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                       max_rows: int = 5_000) -> LanguageModel:
    """Learn word and n-gram frequencies per language from labelled texts.

    At most about ``max_rows`` texts are read, which bounds the model; it keeps
    all their words and n-grams. Rows with a null text or language
    teach nothing; without any labelled row the model knows no language.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(subset=["text", "lang"])
    rows = labelled_sample(rows, "id", max_rows)

    def count_words(batches):
        counts: Counter = Counter()
        for batch in batches:
            for name, text in zip(batch.column("lang").to_pylist(), texts_of(batch)):
                counts.update((name, w) for w in words_in(text))
        yield pa.RecordBatch.from_pydict({"lang": [k for k, _ in counts], "word": [w for _, w in counts],
                                          "n": pa.array(counts.values(), pa.int64())},
                                         schema=pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))

    def count_grams(batches):
        for batch in batches:
            counts: Counter = Counter()
            for name, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams_in(word, size):
                        counts[name, gram] += n
            yield pa.RecordBatch.from_pydict({"lang": pa.array([k for k, _ in counts], pa.string()),
                                              "gram": pa.array([g for _, g in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

    words = rows.select("lang", "text").mapInArrow(count_words, "lang string, word string, n long")
    words = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language_words")
    grams = words.mapInArrow(count_grams, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    return LanguageModel(languages, *relative_logs(words, "word", languages, lambda _: 0), *relative_logs(grams, "gram", languages, len))


class Identifier:
    """Scores blocks of texts; each distinct stretch between spaces is scored once."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.words, self.grams = ({k: i for i, k in enumerate(keys.split("\n"))} for keys in (model.words, model.grams))
        self.clear()

    def clear(self) -> None:
        self.seen: dict[bytes, int] = {}
        self.scores = np.empty((0, len(self.model.languages) + 1))

    def word_score(self, word: str) -> np.ndarray:
        """A known word's own log frequencies, else the mean over its longest known n-grams."""
        at = self.words.get(word)
        if at is not None:
            return self.model.word_logs[at]
        for size in range(LONGEST_GRAM, 0, -1):
            if known := [self.grams[g] for g in grams_in(word, size) if g in self.grams]:
                return sum(map(self.model.gram_logs.__getitem__, known)) / len(known)
        return np.zeros(len(self.model.languages))

    def __call__(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """(language of each text, its probability among the known languages)."""
        split = [t.split() for t in texts]
        if len(self.seen) > MAX_MEMO:
            self.clear()
        if new := {w for words in split for w in words if w not in self.seen}:
            rows = np.zeros((len(new), self.scores.shape[1]))
            for row, stretch in zip(rows, new):
                for word in words_in(stretch):
                    row[:-1] += self.word_score(word)
                    row[-1] += 1
                self.seen[stretch] = len(self.seen)
            self.scores = np.concatenate([self.scores, rows])
        names, best = [], np.zeros(len(texts))
        for i, words in enumerate(split):
            total = self.scores[np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))].sum(axis=0)
            if not total[-1] or not self.model.languages:
                names.append(UNKNOWN)
                continue
            chance = np.exp(total[:-1] - total[:-1].max())
            names.append(self.model.languages[int(chance.argmax())])
            best[i] = chance.max() / chance.sum()
        return names, best


def identify_language(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every whole text, with its id.

    A text that is null or has no letter gets ``und`` and 0. Ties go to the first
    language in alphabetical order.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def judge(batches):
        identify = Identifier(known.value)
        for batch in batches:
            for block in text_blocks(batch):
                names, best = identify(texts_of(block))
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(names, pa.string()), pa.array(best)],
                                                 ["id", "lang_pred", "score"])

    return docs.mapInArrow(judge, T.StructType([
        docs.schema["id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    ).withColumnRenamed("id", doc_id)


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = 0.4, text: str = "text") -> DataFrame:
    """Drop texts without a letter and those whose best language stays below ``min_score``; keep all columns."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        identify = Identifier(known.value)
        for batch in batches:
            for block in text_blocks(batch, text):
                _, best = identify(texts_of(block, text))
                yield block.filter(pa.array(best >= min_score))

    return docs.mapInArrow(keep, docs.schema)
