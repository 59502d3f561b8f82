"""Token counts against encoding each text in one go."""

import os
import random

import pytest
from tokenizers import Tokenizer

from toxlens.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["the", " quick", "  ", "\n\n", "'s", "'re", " don't", "é", " été", "日本語", "🙂", "<|endoftext|>", "<|endof", " ", "\t", " 1234",
         "!!", " ", "\x1c", "\x85", " ", "x" * 40, "-", "\r\n", "ß "]


def in_one_go(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def mixed_texts(n, parts, seed=5):
    pick = random.Random(seed)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, parts))) for _ in range(n)]


def test_stretches_count_like_whole_texts():
    with open(FILE, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    texts = mixed_texts(3000, 12)
    assert counter.count([t.encode() for t in texts]) == in_one_go(texts)


@pytest.mark.parametrize("chunk, overlap", [(40, 39), (64, 32), (300, 60)])
def test_spliced_chunks_count_like_whole_texts(spark, chunk, overlap):
    texts = [*mixed_texts(300, 60), None, "", "y" * 5000, " " * 3000, "one " * 2000, "one " * 2000, "🙂" * 700]
    rows = [(i % 290, t, "extra") for i, t in enumerate(texts)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    counted = count_tokens(docs, FILE, chunk_bytes=chunk, overlap_bytes=overlap)
    want = sorted((i, len((t or "").encode()), n) for (i, t, _), n in zip(rows, in_one_go(texts)))
    assert sorted(map(tuple, counted.collect())) == want


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            TokenCounter(file.read())
