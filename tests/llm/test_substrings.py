import hashlib
import random
import re

from eventmap.llm.substrings import remove_repeats


def expected(docs, window):
    """Compare every window with all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            sequence = tuple(words[i:i + window])
            if sequence in seen:
                gone.update(range(i, i + window))
            seen.add(sequence)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def corpus():
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz")
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 45, 80)]
    docs = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += [word() for _ in range(rng.randrange(30))]
            piece = list(rng.choice(passages))
            if rng.random() < 0.4:
                piece[rng.randrange(len(piece))] = "changed"
            words += piece[rng.randrange(3):]
        docs.append((i, rng.choice([" ", "\n", "\x0b "]).join(words)))
    docs += [(200 + i, docs[40][1]) for i in range(30)]
    return docs + [(300, "a " * 70), (301, None), (302, ""), (303, "é ü " * 50)]


def test_equals_comparing_all_windows(spark):
    docs = corpus()
    random.Random(2).shuffle(docs)
    rows = spark.createDataFrame([(d, t, "x", d) for d, t in docs], "doc_id long, text string, n_words string, stretches long")
    got = remove_repeats(rows.repartition(6)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected(docs, 20)
    assert all(r.stretches == r.doc_id for r in got)
    assert all(r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in got)


def test_repeated_rows_null_keys_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = remove_repeats(rows, digests_only=True)
    assert sorted((r.doc_id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert remove_repeats(rows.limit(0)).count() == 0
