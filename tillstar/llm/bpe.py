"""Byte-pair encoding and decoding with the vocabulary of a public byte-level tokenizer."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillstar.llm.words import SLICE_BYTES, text_slices

#: How the tokenizer's vocabulary splits a text into words before merging bytes.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

SHORT_WORD = 64  # bytes; longer words are merged through a heap
CACHED_WORDS = 300_000  # words remembered by a task before it starts afresh
_NO_RANK = np.iinfo(np.int32).max


def _printable_bytes() -> dict[str, int]:
    """The vocabulary writes a byte as its Latin-1 character if printable, else as characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A vocabulary with its merges, ready to be sent to tasks (a few MB, fixed by the tokenizer)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], _printable_bytes()
        self.pieces = [b""] * (1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]))
        for piece, i in ids.items():
            self.pieces[i] = bytes(letters[c] for c in piece)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.special.items():
            self.pieces[i] = content.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int32)
        self.bytes = np.zeros(256, dtype=np.int32)
        for letter, b in letters.items():
            self.bytes[b] = ids[letter]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbours; the lowest merges first."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], _NO_RANK)

    def merge_short(self, words: np.ndarray) -> list[bytes]:
        """Token ids, as the bytes of 32-bit integers, of many words of one length (word x byte).

        Each word holds its parts and the ranks of neighbouring parts in one
        row.  Again and again the lowest rank of a row is found, its boundary
        deleted and the ranks beside it looked up anew.
        """
        parts = self.bytes[words]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        done = [b""] * len(words)
        alive = np.arange(len(words))
        while len(alive):
            lowest = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(alive), int)
            best = ranks[np.arange(len(alive)), lowest] if ranks.shape[1] else np.full(len(alive), _NO_RANK)
            over = best == _NO_RANK
            ids, width = parts[over].tobytes(), parts.itemsize * parts.shape[1]
            for place, i in enumerate(alive[over].tolist()):
                done[i] = ids[place * width : (place + 1) * width]
            alive, parts, ranks, lowest, best = alive[~over], parts[~over], ranks[~over], lowest[~over], best[~over]
            if not len(alive):
                break
            row = np.arange(len(alive))
            parts[row, lowest] = self.merged[best]
            keep = np.arange(parts.shape[1]) != (lowest + 1)[:, None]
            parts = parts[keep].reshape(len(alive), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(alive), -1)
            for side in (lowest - 1, lowest):
                ok = (side >= 0) & (side < ranks.shape[1])
                at = side[ok]
                ranks[row[ok], at] = self.rank(parts[row[ok], at], parts[row[ok], at + 1])
        return done

    def merge_long(self, word: bytes) -> bytes:
        """Token ids of one long word: the same merges in the same order, from a heap of ranks."""
        parts = self.bytes[np.frombuffer(word, dtype=np.uint8)]
        heap = [(r, i, i + 1) for i, r in enumerate(self.rank(parts[:-1], parts[1:]).tolist()) if r != _NO_RANK]
        heapq.heapify(heap)
        ids = parts.tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        table = self.lookup()
        while heap:
            rank, i, j = heapq.heappop(heap)
            if ids[i] < 0 or after[i] != j or table.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (near := table.get((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (near, a, b))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def lookup(self) -> dict[tuple[int, int], int]:
        """The merges as a dictionary, made when the first long word comes."""
        if not hasattr(self, "_table"):
            keys = zip((self.pairs >> 32).tolist(), (self.pairs & 0xFFFFFFFF).tolist(), strict=True)
            self._table = dict(zip(keys, self.ranks.tolist(), strict=True))
        return self._table


class Encoder:
    """Encodes texts within a task and remembers the words that it has met.

    Ids are kept as the bytes of 32-bit integers, so a text's ids are its words' joined.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.word = regex.compile(WORD_PATTERN)
        self.known: dict[str, bytes] = {}
        names = sorted(pairs.special, key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None

    def words(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.word.findall(text)
        out: list[str] = []
        for piece in self.special.split(text):
            out += [piece] if piece in self.pairs.special else self.word.findall(piece)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        if not self.known:
            self.known = {name: np.int32(i).tobytes() for name, i in self.pairs.special.items()}
        self.learn(set(chain.from_iterable(split)) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def learn(self, words: Iterable[str]) -> None:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            by_length.setdefault(len(raw := word.encode()), []).append((word, raw))
        for length, group in by_length.items():
            if length > SHORT_WORD:
                self.known |= {word: self.pairs.merge_long(raw) for word, raw in group}
                continue
            table = np.frombuffer(b"".join(raw for _, raw in group), dtype=np.uint8).reshape(-1, length)
            self.known |= zip((word for word, _ in group), self.pairs.merge_short(table), strict=True)


def _lists(rows: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(rows), np.int32)
    offsets = np.concatenate([[0], np.cumsum([len(r) // ids.itemsize for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ids)


def encode_texts(docs: DataFrame, pairs: BytePairs) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``.  A NULL or empty text has none."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pairs)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                rows = batch.slice(part.first_row, part.rows)
                ids = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), _lists(ids).cast(schema.field(1).type)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, pairs: BytePairs) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; bytes that are not UTF-8 become replacement characters."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
    step = max(1, SLICE_BYTES // 4_000)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pairs.pieces.__getitem__
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                texts = [b"".join(map(piece, ids or ())).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
                columns = [batch.column("doc_id"), batch.column("ids").cast(schema.field(1).type), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")
