import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pointcluster.llm import bpe

# Texts made up for the test.
TEXTS = ["", " ", "Hello world", "don't stop, WE'LL go 123 times!!", "aaaaaaaaaaaaaaa aa aaa", "naïve ΣΑΣ İstanbul ẞ",
         "a<|endoftext|>b <|startoftext|> c", "é́ ½ ٣ 你好 \U0001f600\U0001f600", "x\u0085y\u001cz​ w",
         "thethethe" * 300, "\x00\x01 tab\tline\r\nend", "<|endoftext|>", "ǅ ŉ ﬁ"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def own():
    return bpe.WordBpe(bpe.read_tokenizer())


def same(own, library, text):
    ids = own.encode(text)
    wanted = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == wanted
    assert own.decode(ids) == library.decode(wanted, skip_special_tokens=False)


@pytest.mark.parametrize("text", TEXTS)
def test_equals_the_library(own, library, text):
    same(own, library, text)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60))
def test_equals_the_library_on_any_text(own, library, text):
    same(own, library, text)


def test_long_texts_are_cut_where_no_word_spans(own, monkeypatch):
    text = "some words, and others' ends " * 40
    whole = own.encode(text)
    monkeypatch.setattr(bpe, "PIECE", 50)
    assert own.encode(text) == whole
    assert "".join(bpe.cut(text)) == text


def test_nulls_repeated_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "", None), (None, "the cat", "y")],
                                 "doc_id long, text string, token_ids string")
    rows = bpe.encode_and_decode(docs, bpe.read_tokenizer()).collect()
    assert [(r["doc_id"], len(r["token_ids"]), r["decoded_text"]) for r in rows] == [
        (1, 0, ""), (1, 0, ""), (2, 0, ""), (None, 8, "the</w> cat</w>")]
    assert bpe.encode_and_decode(docs.limit(0), bpe.read_tokenizer()).count() == 0
