"""Token counts against the tokenizers library itself."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.token_counts import TokenCounter, count_tokens
from barcast.llm.tokens import PieceTokenizer, read_tokenizer

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made-up texts: special tokens written out, control characters, final sigmas, long runs, no spaces.
TEXTS = ["a<|endoftext|>b <|startoftext|>", "ΑΣ ΣΑΣ İx", "\x01 a\x01b", " x́ é", "aaaaaaaaa " * 3, "a" * 5000 + "1" * 50, "", " \t\n",
         "don't THEY'LL", " \x1c\x1dz 　q", "日本語テキスト 한국어", "\U0001f600" * 30, "x\x00y", "xyzzy" * 4000]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(path, texts):
    return [e.ids for e in read_tokenizer(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_counts_and_ids_are_those_of_the_library(name):
    wanted = plain_ids(path_of(name), TEXTS)
    assert TokenCounter(path_of(name)).count(TEXTS).tolist() == [len(ids) for ids in wanted]
    flat, sizes = PieceTokenizer(path_of(name)).encode(TEXTS)
    assert sizes.tolist() == [len(ids) for ids in wanted]
    assert flat.tolist() == [i for ids in wanted for i in ids]


COUNTERS = {name: TokenCounter(path_of(name)) for name in FILES}


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF), max_size=60), max_size=8))
def test_any_text_has_the_count_of_the_library(name, texts):
    assert COUNTERS[name].count(texts).tolist() == [len(ids) for ids in plain_ids(path_of(name), texts)]


def test_a_text_longer_than_a_stretch_is_counted_whole(monkeypatch):
    monkeypatch.setattr("barcast.llm.frames.stretches_of.__defaults__", (50,))
    text = "some words, 12 of them\n\n and  more " * 40
    assert TokenCounter(path_of(FILES[0])).count([text, text]).tolist() == [len(i) for i in plain_ids(path_of(FILES[0]), [text, text])]


def test_every_row_gets_its_own_count(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "Été one", 5), (3, "Été one", 5), (None, "word " * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(docs, path_of(FILES[0])).collect()), key=str)
    size = len(plain_ids(path_of(FILES[0]), ["Été one"])[0])
    assert got == sorted([(1, 0, 0, False), (2, 0, 0, False), (3, 9, size, False), (3, 9, size, False), (None, 15000, 3000, True)], key=str)
    assert count_tokens(docs.limit(0), path_of(FILES[0])).count() == 0
