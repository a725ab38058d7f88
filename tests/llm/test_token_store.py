import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from logferry.llm import token_store
from logferry.llm.tokens import CachedEncoder
from logferry.llm.wavelet import WaveletMatrix

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD = [
    "it's we'll DON'T x's", "a\tb  c\n\n d", "", "  lead", "tail  ", "a.b,c! ...!!", "É́ é á b", "x y", "ß İ ſ K", "日本語 text",
    "a\x1cb c", "10 200,3 abc1", " \n a\n\nb", "e .́ x", "foo<|endoftext|> bar <|endoftext|>", "a <|startoftext|> b", "a <|ENDOFTEXT|> b", "word " * 300_000, "x" * 3000,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_gives_the_tokenizer_ids(name):
    own = CachedEncoder(os.path.join(FOLDER, name), cache_size=5)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    for text in ODD:
        assert own.ids(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(300)), [7, 0, 50256, 7, 1] * 50])
def test_wavelet_matrix(values):
    data = np.array(values, np.uint32)
    matrix = WaveletMatrix.loads(WaveletMatrix.of(data).dumps())
    assert matrix.values().tolist() == values
    if values:
        assert matrix.access(np.arange(len(values))).tolist() == values
    for v in {*values[:20], 3, 70_000}:
        at = [i for i, x in enumerate(values) if x == v]
        assert matrix.count(v) == len(at) and matrix.occurrences(v).tolist() == at
        assert matrix.rank(v, np.arange(len(values) + 1)).tolist() == [values[:i].count(v) for i in range(len(values) + 1)]


def test_store_round_trip(spark, tmp_root):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    texts = {i * 3: t for i, t in enumerate([None, *ODD, *[f"document {i} says hello" for i in range(200)]])}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, shard int").repartition(5)
    store = f"{tmp_root}/tokens"
    token_store.write_tokens(df, store, path, shard_tokens=500)
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.id: r for r in token_store.read_tokens(spark, store).collect()}
    hello, where = tokenizer.encode(" hello").ids[0], set()
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)
        where |= {(i, k) for k, x in enumerate(ids) if x == hello}
    assert len(found) == len(texts)
    assert {(r.id, r["at"]) for r in token_store.find_token(spark, store, hello).collect()} == where


def test_empty_store(spark, tmp_root):
    df = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_tokens(df, f"{tmp_root}/none", os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_store.read_tokens(spark, f"{tmp_root}/none").collect() == []
