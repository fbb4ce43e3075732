"""Scoring texts with a small causal self-attention model of their subwords."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmap.llm.bpe import SPLIT
from eventmap.llm.common import written
from eventmap.llm.segments import groups

CLASSES = 32       # the model predicts a class, then the token within it
CONTEXT = STEP = 64  # a window scores STEP tokens that see CONTEXT or more before them
WIDTH = 16
BATCH = 128        # windows a training step
ROUNDS = 4         # how often the copies of the model that tasks train are averaged
RATE = 0.01
SLICE = 8192       # weights that are averaged together
REMEMBERED = 500_000  # words that a task knows at once
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_END = -1  # the key of the end of a text among the word hashes


class Words(dict):
    """Numbers of words, given as words come, and what is known of each numbered word.

    ``hashes``, ``sizes`` and ``ids`` hold their hashes, how many subwords they have and those
    of all words joined.  ``times`` has their counts in ``common`` (sorted hashes and their
    counts), 0 for others.  Number 0 is the end of a text.
    """

    def __init__(self, ranks: dict[bytes, int], common: tuple[np.ndarray, np.ndarray] = (np.empty(0), np.empty(0))):
        super().__init__()
        self.start, self.end = len(ranks), len(ranks) + 1
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opening = np.zeros(len(ranks), bool)  # ids that start with a space, and so start a word
        self.opening[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.common = common
        self.forget()

    def forget(self) -> None:
        self.clear()
        self[b""] = 0
        self.new: list[bytes] = []
        self.hashes, self.sizes, self.ids = np.array([_END]), np.array([1]), np.array([self.end], "uint32")
        self.times = self._times(self.hashes)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _times(self, hashes: np.ndarray) -> np.ndarray:
        known, times = self.common
        if not len(known):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, times[at], 0)

    def _encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The joined ids of words, and how many each has."""
        ids = np.array(self.encoding.encode_ordinary(" " + b" ".join(words).decode()), "uint32")
        starts = np.flatnonzero(self.opening[ids])
        if len(starts) == len(words):
            return ids, np.diff(starts, append=len(ids))
        # A token reaches across words, which can happen where words are Unicode spaces.
        each = [self.encoding.encode_ordinary(" " + word.decode()) for word in words]
        return np.array([i for ids in each for i in ids], "uint32"), np.array(list(map(len, each)))

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of all texts, each text with its end, and how many each text has."""
        numbers, counts = array("q"), []
        for text in texts:
            own = (text or "").encode().translate(_LOWER).split()
            numbers.extend(map(self.__getitem__, own))
            numbers.append(0)
            counts.append(len(own) + 1)
        if self.new:
            hashes = np.array(list(map(xxhash.xxh64_intdigest, self.new)), "uint64").view("int64")
            ids, sizes = self._encoded(self.new)
            self.hashes, self.times = np.append(self.hashes, hashes), np.append(self.times, self._times(hashes))
            self.ids, self.sizes, self.new = np.append(self.ids, ids), np.append(self.sizes, sizes), []
        return np.frombuffer(numbers, "int64"), np.array(counts)

    def subwords(self, numbers: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """The subword ids of each text, given what ``of`` returns."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        before = (np.cumsum(self.sizes) - self.sizes)[numbers]
        ids = self.ids[np.repeat(before - ends + sizes, sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum(counts)[:-1] - 1])


def _exp(x: np.ndarray, limit: float) -> np.ndarray:
    return np.exp(np.clip(x, -limit, limit, out=x), out=x)


def _total(x: np.ndarray) -> np.ndarray:
    """Sums of rows; a product with ones costs less than a sum over a short axis."""
    return x @ np.ones((x.shape[-1], 1), x.dtype)


def _order(values: np.ndarray, limit: int) -> np.ndarray:
    """The order that sorts numbers below ``limit``; numpy sorts short integers much faster."""
    return np.argsort(values.astype("uint16") if limit <= 1 << 16 else values, kind="stable")


def _windows(ids: np.ndarray, start: int) -> np.ndarray:
    """The windows of a text.  They overlap by their context, so that each token is
    among the last STEP of one window; ``start`` fills up both ends."""
    steps = -(-len(ids) // STEP)
    padded = np.full(CONTEXT + 1 + steps * STEP, start, "int32")
    padded[CONTEXT + 1:CONTEXT + 1 + len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, CONTEXT + STEP + 1)[::STEP]


def _gathered(parts: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """The rows of all parts, ``size`` or more at a time; the last ones may be fewer."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= size:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


@dataclass
class Model:
    """One attention layer over token and place embeddings, then a softmax over classes
    and one over the tokens of the class.

    Tokens are numbered by class: ``rank`` has the number of each token, and those of
    class c go from ``bounds[c]`` to ``bounds[c + 1]``.
    """
    weights: dict[str, np.ndarray]
    rank: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def new(counts: np.ndarray, seed: int = 0) -> Model:
        """A model that gives each token its share of the corpus, whatever the context.

        Classes hold tokens of similar counts, and similar sums of the counts' square
        roots: that makes the class of an average token of the corpus smallest.  Tokens that
        never occur have a class of their own.
        """
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), "int64")
        rank[order] = np.arange(len(order))
        shares = (counts[order] + 1.0) / (counts + 1.0).sum()
        seen = np.count_nonzero(counts) or len(order)
        mass = np.cumsum(np.sqrt(shares[:seen]))
        bounds = np.unique(np.searchsorted(mass, mass[-1] * np.arange(1, CLASSES) / CLASSES) + 1)
        bounds = np.unique([0, *bounds[bounds < seen], seen, len(order)])
        totals = np.add.reduceat(shares, bounds[:-1])
        rng = np.random.default_rng(seed)
        shapes = {"token": (len(order), WIDTH), "place": (CONTEXT + STEP, WIDTH), "query": (WIDTH, WIDTH),
                  "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH)}
        weights = {k: rng.normal(size=s) / 4 for k, s in shapes.items()}
        # States end with a one, so the last weight of each class and member is its share.
        for name, prior in (("out", totals), ("member", shares / np.repeat(totals, np.diff(bounds)))):
            weights[name] = np.zeros((len(prior), WIDTH + 1))
            weights[name][:, -1] = np.log(prior)
        return Model({k: v.astype("float32") for k, v in weights.items()}, rank, bounds)

    @functools.cached_property
    def classes(self) -> np.ndarray:
        """The class of each number."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def copy(self, flat: np.ndarray | None = None) -> Model:
        """The same model with weights of its own, from ``flat`` if given."""
        ends = np.cumsum([w.size for w in self.weights.values()])[:-1]
        values = np.split(self.flat() if flat is None else flat.copy(), ends)
        return replace(self, weights={k: v.reshape(w.shape) for (k, w), v in zip(self.weights.items(), values)})

    def forward(self, inputs: np.ndarray, first: int = 0) -> tuple[np.ndarray, ...]:
        """The states after places ``first`` and later, and what they were made of.

        A token weighs an earlier one by the product of their positive features.  So the places
        before ``first``, which all tokens see, are summed up once for each window.
        """
        w, n = self.weights, inputs.shape[1]
        x = w["token"].take(inputs, 0)
        x += w["place"][:n]
        q, k = _exp(x[:, first:] @ w["query"], 10), _exp(x @ w["key"], 10)
        v = np.ones((*x.shape[:2], WIDTH + 1), x.dtype)  # the ones add up the weights
        np.matmul(x, w["value"], out=v[..., :-1])
        attention = q @ np.ascontiguousarray(k[:, first:].transpose(0, 2, 1))
        attention *= np.tri(n - first, dtype=x.dtype)
        before = k[:, :first].transpose(0, 2, 1) @ v[:, :first]
        h = attention @ v[:, first:]
        h += q @ before
        total = h[..., -1:].copy()
        h /= total
        h[..., :-1] += x[:, first:]
        return h, total, attention, before, x, q, k, v

    def ordered(self, targets: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of all targets but ``padding`` by their numbers, and those numbers."""
        real = np.flatnonzero(targets != padding)
        ranks = self.rank[targets[real]]
        order = _order(ranks, len(self.rank))
        return real[order], ranks[order]

    def members(self, h: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """For some of the states at a time, all of one class: which they are, the numbers of
        the class's tokens and the odds of those.  States are in the order of ``ranks``."""
        edges = np.searchsorted(ranks, self.bounds)
        for c in np.flatnonzero(np.diff(edges)):
            own = slice(self.bounds[c], self.bounds[c + 1])
            block = max(1, (1 << 20) // (own.stop - own.start))  # a class can have most tokens of the vocabulary
            member = self.weights["member"][own].T
            for begin in range(edges[c], edges[c + 1], block):
                at = slice(begin, min(begin + block, edges[c + 1]))
                yield at, own, _exp(h[at] @ member, 60)

    def logs(self, windows: np.ndarray, first: int = 0, padding: int = -1) -> np.ndarray:
        """The log10 probabilities of the tokens that follow places ``first`` and later; 0 for ``padding``."""
        h = self.forward(windows[:, :-1], first)[0].reshape(-1, WIDTH + 1)
        order, ranks = self.ordered(windows[:, first + 1:].ravel(), padding)
        h, every = h[order], np.arange(len(order))
        odds = _exp(h @ self.weights["out"].T, 60)
        found = odds[every, self.classes[ranks]] / _total(odds)[:, 0]
        for at, own, odds in self.members(h, ranks):
            found[at] *= odds[every[:len(odds)], ranks[at] - own.start] / _total(odds)[:, 0]
        result = np.zeros(windows[:, first + 1:].size, found.dtype)
        result[order] = np.log10(np.maximum(found, 1e-37))
        return result.reshape(len(windows), -1)

    def gradients(self, windows: np.ndarray, first: int = 0, padding: int = -1) -> dict[str, np.ndarray]:
        """Of the mean loss of the tokens that follow places ``first`` and later, without ``padding``."""
        found = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for name, rows, g in self.changes(windows, first, padding):
            found[name][rows] += g
        return found

    def changes(self, windows: np.ndarray, first: int = 0,
                padding: int = -1) -> Iterator[tuple[str, slice | np.ndarray, np.ndarray]]:
        """The gradients as weights, some of their rows, and the gradient of those; others are zero."""
        w, inputs = self.weights, windows[:, :-1]
        h, total, attention, before, x, q, k, v = self.forward(inputs, first)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        order, ranks = self.ordered(windows[:, first + 1:].ravel(), padding)
        states, every, share = flat(h)[order], np.arange(len(order)), h.dtype.type(1 / len(order))
        d = _exp(states @ w["out"].T, 60)
        d *= share / _total(d)
        d[every, self.classes[ranks]] -= share
        yield "out", slice(None), d.T @ states
        sorted_dh, rows, members = d @ w["out"], [], []
        for at, own, d in self.members(states, ranks):
            d *= share / _total(d)
            d[every[:len(d)], ranks[at] - own.start] -= share
            sorted_dh[at] += d @ w["member"][own]
            if rows and rows[-1][0] == own.start:
                members[-1] += d.T @ states[at]
            else:
                rows.append(np.arange(own.start, own.stop))
                members.append(d.T @ states[at])
        yield "member", np.concatenate(rows), np.concatenate(members)
        dh = np.zeros_like(h)
        flat(dh)[order] = sorted_dh
        dh = dh[..., :-1]
        later = slice(first, None)
        dsums = np.empty((*dh.shape[:2], WIDTH + 1), dh.dtype)
        np.divide(dh, total, out=dsums[..., :-1])
        dsums[..., -1] = -np.einsum("ijk,ijk->ij", dsums[..., :-1], h[..., :-1] - x[:, later])
        dattention = dsums @ v[:, later].transpose(0, 2, 1)
        dattention *= np.tri(dh.shape[1], dtype=dh.dtype)
        dbefore = q.transpose(0, 2, 1) @ dsums
        dq = dattention @ k[:, later] + dsums @ before.transpose(0, 2, 1)
        dq *= q
        dk, dv = np.empty_like(k), np.empty_like(v)
        np.matmul(v[:, :first], dbefore.transpose(0, 2, 1), out=dk[:, :first])
        np.matmul(dattention.transpose(0, 2, 1), q, out=dk[:, later])
        dk *= k
        np.matmul(k[:, :first], dbefore, out=dv[:, :first])
        np.matmul(attention.transpose(0, 2, 1), dsums, out=dv[:, later])
        dv = np.ascontiguousarray(dv[..., :-1])
        dx = dk @ w["key"].T
        dx += dv @ w["value"].T
        dx[:, later] += dh + dq @ w["query"].T
        order = _order(inputs.ravel(), len(self.rank))
        tokens = inputs.ravel()[order]
        new = np.flatnonzero(np.diff(tokens, prepend=-1))
        every = slice(None)
        yield "token", tokens[new], np.add.reduceat(flat(dx)[order], new)
        yield "place", slice(inputs.shape[1]), dx.sum(0)
        yield "query", every, flat(x[:, later]).T @ flat(dq)
        yield "key", every, flat(x).T @ flat(dk)
        yield "value", every, flat(x).T @ flat(dv)

    def train(self, texts: Iterator[np.ndarray], start: int, passes: int, held: int,
              rates: Callable[[int], float]) -> int:
        """Adam on all windows of the texts, ``passes`` times, shuffled among the ``held`` or more that
        are in memory together; ``rates`` has the rate of each step.  A step moves only the rows that its
        windows use.  Returns the number of windows."""
        rng, step, seen = np.random.default_rng(0), 0, 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for windows in _gathered((_windows(ids, start) for ids in texts), held):
            seen += len(windows)
            for order in (rng.permutation(len(windows)) for _ in range(passes)):
                for at in range(0, len(order), BATCH):
                    step += 1
                    rate = np.float32(rates(step) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step))
                    for k, rows, g in list(self.changes(windows[order[at:at + BATCH]], CONTEXT, start)):
                        m, s = moments[k]
                        m[rows] = mean = np.float32(0.9) * m[rows] + np.float32(0.1) * g
                        s[rows] = square = np.float32(0.99) * s[rows] + np.float32(0.01) * g * g
                        self.weights[k][rows] -= rate * mean / (np.sqrt(square) + np.float32(1e-8))
        return seen

    def score(self, texts: Iterator[np.ndarray], start: int) -> np.ndarray:
        """The log10 probability of all tokens of each text; none is empty."""
        sizes, sums = [], []

        def parts() -> Iterator[np.ndarray]:
            for ids in texts:
                sizes.append(-(-len(ids) // STEP))
                yield _windows(ids, start)

        for windows in _gathered(parts(), BATCH):
            for at in range(0, len(windows), BATCH):
                part = windows[at:at + BATCH]
                sums.append(self.logs(part, CONTEXT, start).sum(1, dtype="float64"))
        return np.add.reduceat(np.concatenate(sums), np.cumsum([0, *sizes[:-1]])) if sizes else np.empty(0)


def _numbered(texts: Iterator[str | None], words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word numbers of some texts at a time, and how many each has."""
    for group in groups(text or "" for text in texts):
        yield words.of(group)


def _subwords(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[np.ndarray]:
    """The subword ids of each text."""
    words = Words(ranks)
    for batch in batches:
        for found in _numbered((text.as_py() for text in batch.column(0)), words):
            yield from words.subwords(*found)
            if len(words) > REMEMBERED:
                words.forget()


def _counted(train: DataFrame, ranks) -> DataFrame:
    """How often each word hash (subword false) and subword id (true) occurs."""
    def rows(words: Words, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        subwords = np.bincount(words.ids, np.repeat(times, words.sizes)).astype("int64")
        for subword, keys, n in ((False, words.hashes, times), (True, np.arange(len(subwords)), subwords)):
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"subword": np.full(len(used), subword), "key": keys[used], "n": n[used]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times = Words(ranks.value), np.zeros(1, "int64")
        for batch in batches:
            for numbers, _ in _numbered((text.as_py() for text in batch.column(0)), words):
                more = np.bincount(numbers, minlength=len(words))
                more[:len(times)] += times
                times = more
                if len(words) > REMEMBERED:
                    yield from rows(words, times)
                    words.forget()
                    times = np.zeros(1, "int64")
        yield from rows(words, times)

    return train.mapInArrow(run, "subword boolean, key long, n long").groupBy("subword", "key").agg(F.sum("n").alias("n"))


def _averaged(copies: DataFrame) -> np.ndarray | None:
    """The mean of the tasks' weights, each counted as often as the windows it has seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for part, seen, value in zip(*(batch.column(c) for c in ("part", "seen", "value"))):
                own = sums.setdefault(part.as_py(), [0, 0.0])
                own[0] += seen.as_py()
                own[1] = own[1] + np.frombuffer(value.as_buffer(), "float32") * float(seen.as_py())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(sums), pa.int32()),
            "value": pa.array([(total / seen).astype("float32").tobytes() for seen, total in sums.values()], pa.binary())})

    # Sorted, so that rounding is the same each time.
    rows = copies.repartition("part").sortWithinPartitions("part", "task").mapInArrow(run, "part int, value binary").collect()
    return np.frombuffer(b"".join(r.value for r in sorted(rows)), "float32") if rows else None


def _trained(train: DataFrame, ranks, counts: np.ndarray, steps: int) -> Model:
    """The model after training on all texts.

    In each round every task trains a copy of the model on its own texts, then the
    copies are averaged.  A round takes twice as many texts as the one before, and
    each text is in one round.  A task has texts for ``steps`` steps or more; if there are
    not as many in all, one task goes through them several times.
    """
    model, start = Model.new(counts), len(ranks.value)
    windows = counts.sum() / STEP + counts[start + 1] / 2  # the last one of a text is half full on average
    tasks = max(1, int(windows / (steps * BATCH)))
    passes = max(1, round(steps * BATCH / max(1, windows)))
    rounds = ROUNDS if tasks > 1 else 1
    parts = 2 ** rounds - 1
    for begun in (2 ** r - 1 for r in range(rounds)):
        shared = train.sparkSession.sparkContext.broadcast(model)
        expected = windows * passes / BATCH / tasks / parts  # steps for one of the parts

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value.copy()
            seen = own.train(_subwords(batches, ranks.value), start, passes, steps * BATCH, lambda step: RATE * (
                1 - (begun + min(step / expected, begun + 1)) / (parts + 0.01)))
            if seen:
                flat = own.flat()
                values = [flat[at:at + SLICE].tobytes() for at in range(0, len(flat), SLICE)]
                yield pa.RecordBatch.from_pydict({
                    "part": np.arange(len(values), dtype="int32"), "seen": np.full(len(values), seen),
                    "task": np.full(len(values), TaskContext.get().partitionId(), "int32"), "value": values})

        part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
        mean = _averaged(train.where(part.between(begun, 2 * begun)).select("text").coalesce(tasks)
                         .mapInArrow(run, "part int, seen long, task int, value binary"))
        if mean is not None:
            model = model.copy(mean)
    return model


def score(docs: DataFrame, held_out: Column, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
          steps: int = 800, frequent: int = 200_000) -> DataFrame:
    """Score each text with models of the texts that are not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (by the attention model over subwords).

    Counts and the weights of the attention model come from all training texts; the model is
    trained for ``steps`` steps or more.  The counts of the ``frequent`` commonest words go to every task; those of
    the others are joined.  Null and empty texts hold just their end.  Repeated
    rows and null keys are kept.  Without training texts all tokens are equally
    unlikely.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text"),
                      F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = own.where("not held_out").select("id", "text")
    counts = written(_counted(train.select("text"), shared), "counts")
    words = counts.where("not subword").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    subword_counts = np.zeros(len(ranks) + 2)
    for row in counts.where("subword").collect():  # at most one for each token of the vocabulary
        subword_counts[row.key] = row.n
    common = words.orderBy(F.desc("n"), "key").limit(frequent).toPandas().sort_values("key")
    tools = docs.sparkSession.sparkContext.broadcast(
        (_trained(train, shared, subword_counts, steps), common["key"].to_numpy("int64"), common["n"].to_numpy("int64")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, *known = tools.value
        words = Words(shared.value, known)
        for batch in filter(len, batches):
            rows: dict[str, list] = {c: [] for c in ("n_tokens", "seen", "logs", "score", "rare")}
            for numbers, counts in _numbered((text.as_py() for text in batch.column(1)), words):
                starts, times = np.cumsum(counts) - counts, words.times[numbers]
                rows["n_tokens"].append(counts)
                rows["seen"].append(np.add.reduceat((times > 0).astype("int64"), starts))
                rows["logs"].append(np.add.reduceat(np.where(times > 0, np.log10(times + 1.0), 0), starts))
                rows["score"].append(model.score(iter(words.subwords(numbers, counts)), words.start))
                ends = np.cumsum(counts - rows["seen"][-1])
                rows["rare"].extend(np.split(words.hashes[numbers[times == 0]], ends[:-1]))
                if len(words) > REMEMBERED:
                    words.forget()
            rare = pa.array(rows.pop("rare"), pa.list_(pa.int64()))
            number = np.frombuffer(os.urandom(8 * batch.num_rows), "int64")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(number), *(pa.array(np.concatenate(v)) for v in rows.values()), rare],
                names=["id", "held_out", "row", *rows, "rare"])

    kind = docs.schema[key].dataType.simpleString()
    scored = written(own.mapInArrow(run, f"id {kind}, held_out boolean, row long, n_tokens long, seen long, "
                                         "logs double, score double, rare array<long>"), "scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    size = float(np.log10(total + distinct + 1.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(key), "held_out", "n_tokens", (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * size).alias("base_score"), "score")
