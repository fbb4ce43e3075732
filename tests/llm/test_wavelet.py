import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmap.llm import wavelet
from eventmap.llm.queries import tokenizer_file
from eventmap.llm.segments import Encoder, Memo, byte_bpe, cut
from eventmap.session import new_run_dir


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json").decode()


def library(tokenizer):
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True
    return lambda text: loaded.encode(text, add_special_tokens=False).ids


def opened(ids, sizes):
    index = pa.RecordBatch.from_pydict({"id": list(range(len(sizes))), "n_tokens": pa.array(sizes, pa.int64())})
    return wavelet.TokenFile(pa.PythonFile(io.BytesIO(b"".join(wavelet.pack(ids, index))), "r"))


@pytest.mark.parametrize("top,n", [(1, 5), (2, 1000), (50_000, 300), (200, 200_001), (1 << 20, 70_000), (7, 0)])
def test_lookups_equal_plain_arrays(top, n):
    rng = np.random.default_rng(top)
    ids = (rng.integers(0, top, n) * rng.random(n)).astype("uint32")
    file = opened(ids, [n])
    assert (file.all_tokens() == ids).all() and file.n == n
    at = rng.integers(0, n, 50) if n else np.zeros(0, int)
    assert (file.tokens(at) == ids[at]).all()
    for token in {0, 1, top - 1, top, 1 << 25, *ids[:20].tolist()}:
        where = np.flatnonzero(ids == token)
        assert file.count(token) == len(where)
        assert (file.places(token) == where).all()
        assert (file.places(token, 1, 4) == where[1:4]).all()
        assert file.count(token, n // 3, n // 2) == ((where >= n // 3) & (where < n // 2)).sum()


def test_segments_encode_like_whole_texts(tokenizer):
    whole, rng = library(tokenizer), random.Random(8)
    known = Memo(byte_bpe(tokenizer), remembered=300)
    texts = ["", " ", "   ", "a  b   c \n d\n  e \t f  g \x1c h <|endoftext|> x", " \n", "x \n"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(120)))
              for alphabet in ("ab  \n", "e 'st1.\t\x85", "é 　ü 中!", "ÿÃ¿ a\x7f") for _ in range(400)]
    for text in texts:
        if len(text) % 2:
            known.add(set(cut(text)))
        assert np.frombuffer(b"".join(known[s] for s in cut(text)), "<u4").tolist() == whole(text), text


def test_documents_come_back_in_order_from_small_shards(spark, tokenizer):
    whole = library(tokenizer)
    rows = [(n, f"text {n} " * (n % 7), 0) for n in random.Random(4).sample(range(-50, 150), 200)]
    rows += [(None, "no id", 1), (None, None, 1), (7, "text again", 2), (7, "text again", 2), (500, "long " * 5000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    shards = wavelet.write(docs, tokenizer, new_run_dir(spark, "ids"), shard_tokens=300)
    got = wavelet.read(shards).orderBy("start").collect()
    assert shards.count() > 5
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert sorted((r.doc_id is None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
        (i is None, i or 0, whole(t or "") + [2]) for i, t, _ in rows)
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens

    joined = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    counts = {r.token: r.n for r in wavelet.count_tokens(shards, [2, 5239, 50_000]).collect()}
    assert counts == {t: sum(ids.count(t) for ids in joined) for t in (2, 5239, 50_000)}
    found = wavelet.find_tokens(shards, 5239).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.position) for r in found) == sorted(
        (r.doc_id is None, r.doc_id or 0, i) for r, ids in zip(got, joined) for i, t in enumerate(ids) if t == 5239)


def test_other_id_types_and_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([("b", "two"), ("a", "one")], "name string, body string")
    shards = wavelet.write(docs, tokenizer, new_run_dir(spark, "ids"), "name", "body", end=50_256)
    got = wavelet.read(shards, docs.schema["name"].dataType, "name").withColumn("crc", F.crc32("ids")).orderBy("start")
    assert [(r.name, r.crc) for r in got.collect()] == [
        (i, zlib.crc32(np.array(library(tokenizer)(t) + [50_256], "<u4").tobytes())) for i, t in [("a", "one"), ("b", "two")]]
    nothing = wavelet.write(docs.limit(0), tokenizer, new_run_dir(spark, "ids"), "name", "body")
    assert wavelet.read(nothing).count() == 0 and wavelet.find_tokens(nothing, 3).count() == 0


def test_many_texts_encode_like_each_by_the_library(tokenizer):
    rng = random.Random(8)
    texts = ["", " ", "a ", " a", "x  y", "a\n b", "it's  \u00e9t\u00e9\t z"] + [
        "".join(rng.choice("ab  \n\t'1\u00e9 ,") for _ in range(rng.randrange(1, 30))) for _ in range(500)]
    library, encode = Tokenizer.from_str(tokenizer), Encoder(byte_bpe(tokenizer), remembered=100)
    for part in (texts[:200], texts[200:], texts):
        assert [ids.tolist() for ids in encode(part)] == [library.encode(t, add_special_tokens=False).ids for t in part]
