import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventmap.llm.alignment import Csr, align, link, link_support
from eventmap.llm.queries import tokenizer_file
from eventmap.llm.segments import byte_level_tokens
from eventmap.session import glob_names, shared_root


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")


def dense(m):
    out = np.zeros((len(m.starts) - 1, m.width), int)
    np.add.at(out, (m.rows, m.columns), m.values)
    return out


def test_products_equal_dense_ones():
    rng = np.random.default_rng(2)
    for _ in range(100):
        n, k, m = rng.integers(0, 7, 3)
        sides = []
        for shape in ((n, k), (k, m)):
            full = rng.integers(0, 3, shape)
            rows, columns = np.nonzero(full)
            sides.append((full, Csr(np.append(0, np.cumsum((full > 0).sum(1))), columns, full[rows, columns], shape[1])))
        (x, a), (y, b) = sides
        assert (dense(a.times(b)) == x @ y).all() and (dense(a.transposed()) == x.T).all()


def test_links_of_a_small_example():
    found = link(np.array([1, 2, 3]), np.array([3, 1, 2]))
    assert dense(found.overlaps).tolist() == [[1, 0, 0], [2, 0, 0], [0, 1, 2]]
    assert found.together.tolist() == [False, True, False, True]
    assert (dense(found.in_groups()) > 0).tolist() == [[1, 0, 0], [1, 0, 0], [0, 1, 1]]


def plain(texts, files):
    """The same rows from whole texts and one token at a time."""
    bpe, model = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    bpe.encode_special_tokens = True
    a_bytes, rows = byte_level_tokens(files[0]), []
    for text in texts:
        a = bpe.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        spelled = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(spelled) != whole or b"".join(a_bytes[i] for i in a) != whole:
            a, b, spelled = [], [], []
        ends = [dict(zip(np.cumsum([len(t) for t in tokens]).tolist(), range(len(tokens))))
                for tokens in ([a_bytes[i] for i in a], spelled)]
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups, i, j = [], 0, 0
        for cut in cuts:
            groups.append(",".join(map(str, a[i:ends[0][cut] + 1])) + "|" + ",".join(map(str, b[j:ends[1][cut] + 1])))
            i, j = ends[0][cut] + 1, ends[1][cut] + 1
        rows.append((len(a), len(b), ";".join(groups), [(a[ends[0][c]], b[ends[1][c]]) for c in cuts]))
    counts = Counter(pair for *_, links in rows for pair in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, len(links), len(links), sum(counts[p] == best[p[1]] for p in links),
             sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
            for n_a, n_b, text, links in rows]


def test_support_equals_a_plain_count(spark, files):
    rng = random.Random(5)
    texts = [None, "", " ", "a ", "  two  spaces ", "tab\tline\n next", "<s> <0x41> <|endoftext|>", "▁ lost",
             "same text again", "same text again", "café 中文 \U0001f600", "x" * 3000, "\x00 zero"]
    texts += [" ".join(rng.choice(["unhappily", "token", "tokens,", "Straße", "12345", "re-do\n"])
                       for _ in range(rng.randrange(60))) for _ in range(80)]
    texts += ["".join(rng.choice("ab \n\té=") for _ in range(60)) for _ in range(80)]
    docs = spark.createDataFrame([(n, t, -1) for n, t in enumerate(texts)], "doc_id long, text string, n_a int")
    got = sorted(map(tuple, link_support(docs.repartition(3), *files, block_segments=200).collect()))
    assert [r[1:] for r in got] == plain(texts, files)
    assert got[7][1:] == (0, 0, 0, 0, 0, 0, "")
    assert link_support(docs.limit(0), *files).count() == 0


def test_repeated_and_null_ids_stay_rows(spark, files):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), ("x", None)], "doc_id string, text string")
    got = link_support(docs, *files).collect()
    assert sorted((r.doc_id or "", r.count_sum) for r in got) == [("", 4), ("", 4), ("x", 0)]


def test_links_of_a_table(spark, files):
    docs = spark.createDataFrame([(1, " unhappily"), (2, None)], "a_ids int, text string")
    full, empty = align(docs, *files).orderBy("text", ascending=False).collect()
    sizes = [len(byte_level_tokens(files[0])[i]) for i in full.a_ids]
    for i, size in enumerate(sizes):
        assert sum(o.bytes for o in full.overlaps if o.a == i) == size
    assert {(o.a, o.b) for o in full.overlaps} <= {(g.a, g.b) for g in full.in_groups}
    assert (empty.a_ids, empty.b_ids, empty.overlaps, empty.in_groups) == ([], [], [], [])


def test_blocks_stay_small_however_many_words_a_task_reads(spark, files):
    docs = spark.range(0, 600, 1, 1).selectExpr("id as doc_id", "repeat('one more word and ', 150) as text")
    pattern = f"{shared_root(spark)}/eventmap/aligned-blocks-*"
    before = set(glob_names(spark, pattern))
    assert link_support(docs, *files).where("n_links >= 600").count() == 600
    new, = set(glob_names(spark, pattern)) - before
    blocks = spark.read.parquet(f"{pattern[:-len('aligned-blocks-*')]}{new}")
    assert blocks.selectExpr("max(length(places))").first()[0] < 1_000_000
