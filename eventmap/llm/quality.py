"""Quality rules for texts, run as a cascade that stops at the first rejection."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAPS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


class Measured:
    """A text with the counts that all rules start from."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.words = self.text.encode().split()  # of bytes: cuts at exactly the characters of GAPS
        self.n_words = len(self.words)
        self.word_chars = len(self.text) - sum(map(self.text.count, GAPS))
        self.n_symbols = sum(map(self.text.count, SYMBOLS))
        lines = [line for line in self.text.split("\n") if line.strip(GAPS)]
        self.n_lines = len(lines)
        self.n_dup_lines = len(lines) - len(set(lines))
        self.n_repeat_words = self._repeated()

    def _repeated(self) -> int:
        """Words in a 3-word window that the text holds twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times, total, covered = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                total += i + 3 - max(i, covered)
                covered = i + 3
        return total


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells whether a text is bad."""
    name: str
    rejects: Callable[[Measured], bool]


def _mostly_capitals(m: Measured) -> bool:
    letters = sum(map(str.isalpha, m.text))
    return 2 * sum(map(str.isupper, m.text)) > letters


RULES = (
    Rule("symbols", lambda m: 20 * m.n_symbols > m.word_chars),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("few_different_words", lambda m: 20 * len(set(m.words)) < m.n_words),
    Rule("capitals", _mostly_capitals),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def too_poor(m: Measured) -> bool:
    """Under 50 words, or more than half of them in repeated 3-word windows."""
    return m.n_words < 50 or 100 * m.n_repeat_words > 50 * m.n_words


def cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample: int = 500) -> list[Rule]:
    """The rules ordered by rejections per second of work.

    Both are estimated on the first ``sample`` texts that a scan meets, each rule on
    each text; only the timings reach the driver.  A rule that rejects nothing
    there comes last.  The order changes the cost of the cascade, never its result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                measured, took = Measured(value.as_py()), []
                for rule in rules:
                    began = time.perf_counter()
                    rejected = rule.rejects(measured)
                    took.append((time.perf_counter() - began, float(rejected)))
                yield pa.RecordBatch.from_pydict({"cost": [[t for t, _ in took]], "rejected": [[r for _, r in took]]})

    tried = docs.select(text).mapInArrow(run, "cost array<double>, rejected array<double>").head(sample)

    def worth(i: int) -> tuple[float, float]:
        cost = sum(r.cost[i] for r in tried)
        return -sum(r.rejected[i] for r in tried) / max(cost, 1e-9), cost

    return [rules[i] for i in sorted(range(len(rules)), key=worth)]


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add the counts of ``Measured``, ``base_failed`` (see ``too_poor``), ``rejected_by``
    (a rule that rejects the text, else null) and ``kept``.

    Rules run only on texts that pass ``too_poor``, in the order that ``cascade``
    finds, up to the first rejection.  A text that several rules reject may name
    any of them.  A null text counts as an empty one and fails.
    """
    ordered = cascade(docs, rules, text)
    added = {c: "long" for c in COUNTS} | {"base_failed": "boolean", "rejected_by": "string", "kept": "boolean"}
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    own = [c for c in docs.columns if c not in added]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own]
                       + [f"{c} {kind}" for c, kind in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(text):
                m = Measured(value.as_py())
                failed = too_poor(m)
                by = None if failed else next((r.name for r in ordered if r.rejects(m)), None)
                rows.append([getattr(m, c) for c in COUNTS] + [failed, by, not failed and by is None])
            columns = list(zip(*rows)) or [[]] * len(added)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in own] + [pa.array(v, kinds[k]) for v, k in zip(columns, added.values())],
                names=own + list(added))

    return docs.mapInArrow(run, schema)


def good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, text=text).where(F.col("kept")).select(*docs.columns)
