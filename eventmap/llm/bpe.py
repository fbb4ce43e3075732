"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Contractions, words, numbers and symbols with a space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Exact BPE of one piece of bytes at a time, in time linear in its length.

    The longest vocabulary tokens are tried first.  A token may follow another
    only if merging the two tokens' bytes by rank gives those two tokens again,
    which is remembered for each pair; a sequence in which all neighbours agree
    is the one that merging the whole piece gives.  Where no token fits, the last
    one is taken back and tried shorter; a place found to be a dead end is never
    entered again.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, remembered: int = 600_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.split = regex.compile(split)
        self.agreeing: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[int, int | None] = {}
        self.pieces: dict[str, bytes] = {}
        self.remembered = remembered
        self.trie = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.merged(token) == [rank]:  # others can only be whole pieces
                self.trie.add_word(token.decode("latin-1"), rank)
        self.trie.make_automaton()

    def merged(self, data: bytes) -> list[int]:
        """The definition of BPE: merge the neighbours of lowest rank until none merge."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, len(self.ranks) + 1), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank > len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def agree(self, a: int, b: int) -> bool:
        known = self.agreeing.get((a, b))
        if known is None:
            if len(self.agreeing) >= self.remembered:
                self.agreeing.clear()
            known = self.agreeing[a, b] = self.merged(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def encode_piece(self, data: bytes) -> array:
        if data in self.ranks:
            return array("I", [self.ranks[data]])
        text, n, sizes = data.decode("latin-1"), len(data), self.sizes
        longest = array("I", bytes(4 * n))  # of the tokens that start at each byte
        for last, rank in self.trie.iter(text):
            longest[last + 1 - sizes[rank]] = rank
        dead = bytearray(n + 1)
        out, at, token = array("I"), 0, longest[0]
        while at < n:
            size = sizes[token]
            if not dead[at + size] and (not out or self.agree(out[-1], token)):
                out.append(token)
                at += size
                token = longest[at] if at < n else 0
                continue
            shorter = self.shorter(token)
            if shorter is not None:
                token = shorter
            else:
                dead[at] = 1
                token = out.pop()
                at -= sizes[token]
        return out

    def shorter(self, token: int) -> int | None:
        """The longest shorter token that starts ``token``."""
        if token not in self.prefixes:
            text = self.tokens[token].decode("latin-1")
            self.prefixes[token] = next(
                (self.trie.get(text[:n]) for n in range(len(text) - 1, 0, -1) if text[:n] in self.trie), None)
        return self.prefixes[token]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        known, out = self.pieces, []
        for piece in self.split.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece.encode()).tobytes()
                if len(piece) <= 64:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", split: str = SPLIT,
           digests_only: bool = False) -> DataFrame:
    """Add the BPE of each text: ``ids`` (binary, little-endian unsigned 32-bit
    integers), ``n_tokens``, ``ids_sha256``, and ``decoded_sha256``, the digest of the
    bytes that the ids decode to.

    The pattern ``split`` cuts a text into pieces, which are encoded separately.
    Which characters are letters or digits follows the installed ``regex``
    release; characters younger than the oldest Unicode tables in use may be cut
    otherwise elsewhere.  A null or empty text has no tokens.  With ``digests_only`` the ids and the
    text are left out.  The ranks, a vocabulary of fixed size, are broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = {"ids": "binary", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    if digests_only:
        added.pop("ids")
    kept = [c for c in docs.columns if c not in added and not (digests_only and c == text)]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
                       + [f"{c} {kind}" for c, kind in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, split)
        for batch in batches:
            columns: dict[str, list] = {c: [] for c in added}
            for value in batch.column(text):
                ids = encoder.encode(value.as_py() or "")
                row = {"ids": ids, "n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                       "decoded_sha256": hashlib.sha256(encoder.decode(ids)).hexdigest()}
                for c in added:
                    columns[c].append(row[c])
            kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(columns[c], kinds[added[c]]) for c in added],
                names=kept + list(added))

    return docs.mapInArrow(run, schema)


_ENCODERS: dict[tuple, Encoder] = {}


def _encoder(ranks: dict[bytes, int], split: str) -> Encoder:
    """One encoder for each vocabulary and worker process, so that tasks share what it remembers."""
    key = (id(ranks), split)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(ranks, split)
    return _ENCODERS[key]
