"""Encoding and decoding against the tokenizer's own library."""

import os
import random

from tokenizers import Tokenizer

from toxlens.llm.bpe import BpeCodec, PairMerger, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_matches_the_library(spark):
    rng = random.Random(4)
    alphabet = "aaabeeinnotths THEİßéÉñ'’ \n\t\x0b\x1c\x85\xa0 ́ΣΣ漢字🙂0129.,!-_<|>"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(1500)]
    texts += ["it's we'll <|endoftext|>x<|startoftext|><|endoftext|> <|endof text|>", "aaaaaaaaaaaaa" * 50, "a" * 3001, "",
              "banana bandana hahahaha " * 4000, "été", "﻿x​", "the " * 50_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(-1, None, None)]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), FILE).collect()
    library = Tokenizer.from_file(FILE)
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(texts[r.doc_id] if r.doc_id >= 0 else "", add_special_tokens=False).ids
        assert r.ids == ids, texts[r.doc_id][:80]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_lower_rank_made_by_a_merge_goes_first():
    ids = {t: i for i, t in enumerate(["a", "b", "c", "ab", "abc", "abab", "cab"])}
    merges = [["c", "ab"], ["a", "b"], ["ab", "ab"]]
    merged, counts = PairMerger({"vocab": ids, "merges": merges})(["cabcab", "abab", "b", "ababab"])
    assert [list(ids)[i] for i in merged] == ["cab", "cab", "abab", "b", "abab", "ab"]
    assert counts.tolist() == [2, 1, 1, 2]


def test_known_pieces_are_not_merged_again():
    with open(FILE, encoding="utf-8") as file:
        codec = BpeCodec(file.read())
    merge, merged = codec.merge, []
    codec.merge = lambda pieces: merged.extend(pieces) or merge(pieces)
    ids = [codec.encode([text])[0].tolist() for text in (b"some words, here", b"(words) here, <|endoftext|> some.words")]
    assert sorted(merged) == sorted(set(merged))
    library = Tokenizer.from_file(FILE)
    assert ids[1] == library.encode("(words) here, <|endoftext|> some.words", add_special_tokens=False).ids


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
