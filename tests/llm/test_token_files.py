"""Token files: exact round trips, on made-up texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aeroflux.llm import jobs, token_files
from aeroflux.session import scratch_path


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def byte_level():
    return vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both_ways(byte_level):
    return Tokenizer.from_str(byte_level), token_files.text_encoder(byte_level)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sé1 ,.\n\t\r\x0b\x1c\x85\xa0 　”γ漢😀_<|>"), max_size=30) | st.just("<|endoftext|>"), max_size=5))
def test_encoding_by_word_equals_encoding_whole_texts(both_ways, texts):
    whole, by_word = both_ways
    texts.append("".join(texts))
    ids, bounds = by_word(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_other_vocabularies_encode_whole_texts():
    words = vocabulary("word_bpe_49k.json")
    text = "Some  Words, and\nmore."
    whole = Tokenizer.from_str(words).encode(text, add_special_tokens=False).ids
    assert token_files.text_encoder(words)(pa.array([text]))[0].tolist() == whole


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_give_ids_back(bits, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, bits), n) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_files_give_documents_back(spark, byte_level, monkeypatch, bits):
    texts = ["one two  three\n", None, "", "x" * 5000, "a b " * 40_000, "ß\x00 😀", "<|endoftext|> # #", "one two  three\n"]
    docs = [(1000 * (-1) ** k * k, text) for k, text in enumerate(texts * 3)] + [(7, "same id"), (7, "same id"), (7, "another"), (None, "no id")]
    path = scratch_path(spark, "token-files")
    df = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, start string").repartition(5)
    token_files.write_token_files(df, path, byte_level, 2, bits)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    encode = Tokenizer.from_str(byte_level).encode
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    assert [r.doc_id for r in rows] == sorted((k for k, _ in docs), key=lambda k: (k is not None, k))
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    assert sorted(zip((str(r.doc_id) for r in rows), ids)) == sorted(
        (str(k), encode(t or "", add_special_tokens=False).ids + [2]) for k, t in docs)


def test_no_documents(spark, byte_level):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, byte_level, 2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_digests_cover_all_documents(spark, data_root):
    rows = jobs.token_file_digests(spark, f"{data_root}/sf0.001").orderBy("doc_id").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
