import random
import re

from eventmap.llm.neardup import components, near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(docs, width):
    """Link all similar pairs, one by one."""
    sets = {d: shingles(t, width) for d, t in docs}
    root = {d: d for d in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in sets}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(3))
    docs = []
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(1, 150))]
        for _ in range(rng.randrange(1, 14)):
            copy = [word() if rng.random() < 0.04 else w for w in base]
            docs.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
            base = copy if rng.random() < 0.5 else base  # chains drift away from their start
    docs += [None, "", " \n", "one", "ONE", "É", "é"]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    got = near_duplicates(rows, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(docs, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_null_keys_and_empty_table(spark):
    text = "some words that come again"
    rows = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(rows).collect())
    assert got == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40, 70)] + [(9, i) for i in range(10, 30)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.root for r in got} == {i: 40 for i in range(41, 71)} | {i: 9 for i in range(10, 30)}
