import random
import re
from collections import Counter

from eventmap.llm.quality import RULES, Measured, Rule, cascade, good, judge


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
    lines, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))


def test_counts_equal_their_definition():
    rng = random.Random(1)
    texts = [None, "", " ", "a", "a a a a a", "x\n\nx\n x\nx", "é ü  #|"]
    texts += ["".join(rng.choice("ab #\n\x0b") for _ in range(rng.randrange(300))) for _ in range(300)]
    for text in texts:
        m = Measured(text)
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == counts(text), text


def test_cascade_puts_the_cheap_and_selective_rule_first(spark):
    slow = Rule("slow", lambda m: sum(i * i for i in range(30_000)) > 0)
    rules = [Rule("never", lambda m: False), slow, Rule("quick", lambda m: m.n_words > 1)]
    docs = spark.createDataFrame([("a b",)] * 30, "text string")
    assert [r.name for r in cascade(docs, rules)] == ["quick", "slow", "never"]
    assert len(cascade(docs.limit(0))) == len(RULES)


def test_verdict_is_that_of_all_rules(spark):
    rng = random.Random(7)
    plain = " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(80))
    texts = [plain, plain.upper(), plain.replace(" ", " ## "), (plain + "\n") * 2, "short", None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = judge(docs).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] + [False] * 6
    assert [r.base_failed for r in rows] == [False, False, False, True, True, True, True]
    assert [r.doc_id for r in good(docs.drop("kept")).collect()] == [0]
    assert judge(docs.limit(0)).count() == 0
