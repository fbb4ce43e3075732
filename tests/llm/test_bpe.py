import hashlib
import os
import random
import struct
import sys
import unicodedata

import pytest
import tiktoken

from eventmap.llm.bpe import SPLIT, Encoder, encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def ids(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def test_ids_equal_the_reference_library(ranks):
    mine, theirs = Encoder(ranks), reference(ranks)
    rng = random.Random(3)
    texts = ["", " ", "aaa" * 3000, "the the\n\n  the\t!!", "It's 12345 o'clock   x", "\x1c\x1d a \x85 b c"]
    for alphabet in ("ab", "aeinrst ", "éèñ ßü😀", "".join(map(chr, range(1, 500))), "=-_#* \n"):
        texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(400))) for _ in range(150)]
    for text in texts:
        data = mine.encode(text)
        assert ids(data) == theirs.encode_ordinary(text), text
        assert mine.decode(data) == text.encode()


def test_tiny_vocabulary_with_dead_ends():
    rng = random.Random(5)
    for _ in range(60):
        ranks = {bytes([b]): b for b in range(256)}
        while len(ranks) < 270:
            joined = b"".join(rng.choice([t for t in ranks if set(t) <= set(b"abc")]) for _ in range(2))
            ranks.setdefault(joined, len(ranks))
        mine, theirs = Encoder(ranks), reference(ranks)
        for _ in range(60):
            text = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 40)))
            assert ids(mine.encode(text)) == theirs.encode_ordinary(text), (text, ranks)


def test_every_assigned_character_is_split_alike():
    # Each lead byte merges with the letter, digit or sign before it only inside one piece.
    ranks = {bytes([b]): b for b in range(256)}
    for before in b"a1!":
        for lead in range(256):
            ranks[bytes([before, lead])] = len(ranks)
    mine, theirs = Encoder(ranks), reference(ranks)
    for start in range(0, sys.maxunicode + 1, 4096):
        chars = [chr(c) for c in range(start, start + 4096) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
        text = "".join(f"a{c}1{c}!{c}\n{c} " for c in chars)
        same = ids(mine.encode(text)) == theirs.encode_ordinary(text)
        assert same, hex(start)


def test_table_with_nulls_repeats_and_clashing_columns(spark, ranks):
    rows = spark.createDataFrame([(1, "two words", 5), (1, "two words", 5), (2, None, 6), (None, "", None)],
                                 "doc_id long, text string, n_tokens int")
    got = encode(rows, ranks).collect()
    assert [r.doc_id for r in got if r.n_tokens == 0] == [2, None] and len(got) == 4
    for r in got:
        assert r.ids_sha256 == hashlib.sha256(r.ids).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert encode(rows.limit(0), ranks, digests_only=True).columns == [
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert encode(rows.limit(0), ranks).count() == 0
