"""Token ids from public tokenizer libraries, for code that runs inside tasks.

Texts are cut before each space that follows another character than white space
(but not before the last character).  No token of the supported vocabularies
reaches across such a cut, so each distinct segment is encoded once and
remembered while it fits.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, count
from typing import Any

import numpy as np
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventmap.llm.bpe import SPLIT

_CUT = re.compile(r"(?<=\S)(?=\x20.)", re.DOTALL)
cut = _CUT.split


def groups(texts: Iterable[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in groups of about ``chars`` characters, or of one longer text."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class Memo(dict):
    """What ``compute`` makes of each distinct segment.

    When it is full, what was used since the last time stays for one more round.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], remembered: int = 250_000,
                 chars: int = 1 << 22):
        super().__init__()
        self.compute, self.remembered, self.chars = compute, remembered, chars
        self.size, self.older = 0, {}

    def make_room(self) -> None:
        if len(self) > self.remembered or self.size > self.chars:
            self.older = dict(self)
            self.clear()
            self.size = 0

    def __missing__(self, segment: str) -> Any:
        self.make_room()
        value = self.older.get(segment)
        if value is None:
            value, = self.compute([segment])
        self.size += len(segment)
        self[segment] = value
        return value

    def add(self, segments: set[str]) -> None:
        """Compute all unknown ``segments`` at once, and keep them until the next call."""
        self.make_room()
        missing = {s for s in segments if s not in self}
        self.size += sum(map(len, missing))
        known = missing & self.older.keys()
        self.update(zip(known, map(self.older.__getitem__, known)))
        new = list(missing - known)
        self.update(zip(new, self.compute(new)))


class _Numbers(dict):
    """The numbers of segments by what follows ``lead`` in them.  New segments are also added to ``new``."""

    def __init__(self, lead: str, new: list[str], numbers: Iterator[int]):
        super().__init__()
        self.lead, self.new, self.numbers = lead, new, numbers

    def __missing__(self, rest: str) -> int:
        self.new.append(self.lead + rest)
        self[rest] = number = next(self.numbers)
        return number


class Encoder:
    """The ids of texts; each distinct segment is encoded once and remembered while it fits.

    ``encode`` gives the ids of each segment as unsigned 32-bit integers.  Segments are
    numbered, so that the ids of many texts are put together at once.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], remembered: int = 400_000,
                 ids: int = 1 << 22):
        self.encode, self.limits = encode, (remembered, ids)
        self.forget()

    def forget(self) -> None:
        self.new: list[str] = []
        numbers = count()
        self.whole, self.spaced = (_Numbers(lead, self.new, numbers) for lead in ("", " "))
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, "int64")
        self.white = np.empty(0, bool)  # whether a segment ends with white space

    def _learn(self) -> None:
        if self.new:
            found = list(self.encode(self.new))
            self.ids = np.append(self.ids, np.frombuffer(b"".join(found), "<u4"))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(i) // 4 for i in found]))
            self.white = np.append(self.white, [s[-1:].isspace() for s in self.new])
            self.new.clear()

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if len(self.white) > self.limits[0] or len(self.ids) > self.limits[1]:
            self.forget()
        numbers = []
        for text in texts:
            first, *others = text.split(" ")
            numbers.append(array("q", [self.whole[first], *map(self.spaced.__getitem__, others)]))
        self._learn()
        for i, text in enumerate(texts):
            # Splitting at every space is much faster than the rule, and differs only for such texts.
            if text.endswith(" ") or self.white[np.frombuffer(numbers[i], "int64")[:-1]].any():
                numbers[i] = array("q", map(self.whole.__getitem__, cut(text)))
        self._learn()
        joined = np.frombuffer(b"".join(numbers), "int64")
        starts, sizes = self.ends[joined], np.diff(self.ends)[joined]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum(list(map(len, numbers)))[:-1]]) if texts else []


_SHARED: dict[tuple, Any] = {}


def shared(make: Callable[..., Any], *arguments: Any) -> Any:
    """``make(*arguments)``, made once for each worker process, so that tasks share what it remembers."""
    key = (make, *arguments)
    if key not in _SHARED:
        _SHARED.clear()
        _SHARED[key] = make(*arguments)
    return _SHARED[key]


def byte_bpe(tokenizer: str, remembered: int = 250_000) -> Callable[[list[str]], Iterator[bytes]]:
    """The encoding function of a byte-level ``tokenizers`` file, given its JSON text.

    It gives each text's ids as unsigned 32-bit integers.  Strings of special tokens count as plain text.  The library's model gets one
    piece of the usual split pattern at a time, which takes half the time of its
    encoder where texts are short.
    """
    model = Tokenizer.from_str(tokenizer).model
    model._resize_cache(0)
    split = regex.compile(SPLIT).findall
    names = {b: c for c, b in _byte_names().items()}

    def ids(new: list[str]) -> Iterator[bytes]:
        # All pieces are spelled at once, parted by a byte that UTF-8 never holds.
        spelled = b"\xff".join(map(str.encode, new)).decode("latin-1").translate(names).split(names[0xFF])
        return (array("I", [t.id for t in model.tokenize(piece)]).tobytes() for piece in spelled)

    known = Memo(ids, remembered)

    def encode(texts: list[str]) -> Iterator[bytes]:
        # Most segments are a space and letters: one piece, which the caller remembers.
        plain = [t[:1] == " " and t[1:].isalpha() for t in texts]
        words, others = ids(list(compress(texts, plain))), [split(t) for t, one in zip(texts, plain) if not one]
        known.add(set().union(*others))
        parts = iter(others)
        return (next(words) if one else b"".join(map(known.__getitem__, next(parts))) for one in plain)

    return encode


def _byte_names() -> dict[str, int]:
    """How byte-level files spell bytes: by the character of that number if it is
    visible in Latin-1, and the other bytes, in order, by the characters from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def pieces(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """The encoding function of a ``sentencepiece`` model, and the bytes of each id.

    The function takes segments that start with a space, which the model adds itself.
    """
    loaded = SentencePieceProcessor(model_proto=model)
    names = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    if any(re.search("[^\u2581]\u2581", name) for name in names):
        raise ValueError("a piece of this model reaches across a space")
    tokens = [bytes([int(name[3:5], 16)]) if loaded.is_byte(i) else name.replace("\u2581", " ").encode()
              for i, name in enumerate(names)]
    return lambda texts: loaded.encode([t[1:] for t in texts], num_threads=1), tokens


def byte_level_tokens(tokenizer: str) -> list[bytes]:
    """The bytes of each id of a byte-level ``tokenizers`` file, given its JSON text."""
    byte_of = _byte_names()
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    tokens = {i: bytes(map(byte_of.__getitem__, name)) for name, i in vocabulary.items()
              if all(c in byte_of for c in name)}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]
