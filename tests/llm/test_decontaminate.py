import random

from eventmap.llm.decontaminate import find_leaks, without_leaks


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_equals_comparing_every_item_with_every_document(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 3, 5, 6, 9, 20, 33, 60, 64, 130])]
    docs = []
    for i in range(150):
        words = [word() for _ in range(rng.choice([0, 5, 60, 900]))]
        piece = rng.choice(items)[1].split()
        if rng.random() < 0.5:
            piece[rng.randrange(len(piece))] = "Changed"
        at = rng.randrange(len(words) + 1)
        docs.append((i, "\n".join(words[:at] + piece[:rng.choice([200, 30])] + words[at:])))
    docs += [(200, None), (201, ""), (202, items[5][1].upper())]
    have, want = spark.createDataFrame(docs, "doc_id long, text string"), set()
    for d, text in docs:
        for i, item in items:
            parts = shingles(item)
            if 100 * len(parts & shingles(text)) >= 80 * len(parts):
                want.add((d, i, len(parts & shingles(text)), len(parts)))
    asked = spark.createDataFrame(items + items[:2] + [(90, None), (91, " ")], "item_id long, text string")
    assert {tuple(r) for r in find_leaks(have, asked).collect()} == want and len(want) > 60
    clean = {r.doc_id for r in without_leaks(have, asked).collect()}
    assert clean == {d for d, _ in docs} - {w[0] for w in want}


def test_null_keys_repeats_and_empty_tables(spark):
    text = "a passage of seven words in all"
    docs = spark.createDataFrame([(None, text, 1), (1, "x " + text, 1), (1, "x " + text, 1)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(None, text)], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in find_leaks(docs, items).collect()) == [
        (0, None), (1, None), (1, None)]
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0
    assert without_leaks(docs, items.limit(0)).columns == docs.columns


def test_a_leak_without_a_key_takes_no_other_row_along(spark):
    text = "a passage of seven words in all"
    docs = spark.createDataFrame([(None, text), (None, "clean"), (None, None), (1, text), (1, "clean too")],
                                 "doc_id long, text string")
    left = without_leaks(docs, spark.createDataFrame([(1, text)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (0, "clean"), (1, "clean too")]
