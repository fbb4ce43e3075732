import random
from collections import Counter

import numpy as np
import pytest

from eventmap.llm.spelling import letters, neighbours, variants


def edits_apart(a, b):
    """Whether exactly one inserted, deleted or replaced letter makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain(counts, ratio):
    """Every word against every other."""
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if edits_apart(word, w))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        rows[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: tuple(r) for w, r in rows.items()}


def test_neighbours_equal_all_pairs():
    rng = random.Random(1)
    for alphabet, size in (("ab", 7), ("abcdefgh", 4), ("aAé\U0001f600", 5), ("a", 3)):
        words = sorted({"".join(rng.choice(alphabet) for _ in range(size)) for _ in range(300)})
        longer = sorted({"".join(rng.choice(alphabet) for _ in range(size + 1)) for _ in range(300)})
        for points in (words, longer):
            got = sorted(zip(*map(np.ndarray.tolist, neighbours(letters(words), letters(points), leaf=3))))
            assert got == [(i, j) for i, a in enumerate(words) for j, b in enumerate(points) if edits_apart(a, b)]


@pytest.mark.parametrize("block_words,sample", [(60_000, 200_000), (5, 200_000), (4, 60)])
def test_variants_equal_all_pairs(spark, block_words, sample):
    rng = random.Random(block_words)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(4, 8))) for _ in range(12)] + ["aaaaa"]
    counts = Counter()
    for stem in stems:
        word, n = stem, 4000
        while n and len(word) > 2:
            counts[word] += n
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + "x" + word[i:], word[:i] + "y" + word[i + 1:]])
            n //= rng.choice((3, 12))
        for _ in range(12):
            i = rng.randrange(len(stem))
            counts[stem[:i] + rng.choice("abcdeé") + stem[i + 1:]] += rng.randrange(1, 5)
    counts.update({"z" * 3000: 2, "z" * 3001: 30, "z" * 2999: 3})
    rows = [(w, n) for w, n in counts.items()] + [(None, 5), ("", 5)]
    occurrences = spark.createDataFrame(rows, "word string, n int").selectExpr("word", "explode(sequence(1, n)) as form")
    expected = plain({w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}, 10)
    got = {r.word: tuple(r)[1:] for r in variants(occurrences, min_length=4, block_words=block_words,
                                                   sample=sample).collect()}
    assert got == expected
    assert any(r[0] and r[0] != r[1] for r in expected.values())  # a form that has a form


def test_words_of_the_same_letters_are_cut_into_parts(spark):
    rng = random.Random(9)
    words = sorted({"".join(rng.sample("aaabbbcc", 8)) for _ in range(200)} | {"aaabbbcd", "aaabbbc"})
    occurrences = spark.createDataFrame([(w,) for w in words for _ in range(2)], "word string")
    got = {r.word: r.n_near for r in variants(occurrences, block_words=8).collect()}
    assert got == {w: sum(edits_apart(w, v) for v in words) for w in words}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert variants(empty).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert variants(empty).count() == 0
