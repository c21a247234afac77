"""Words, shingles and windows of whole Arrow columns as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
All of them are single ASCII bytes, so words are found on the UTF-8 buffer of a
column without decoding it.  Words and word windows are compared by 64-bit
polynomial hashes taken from prefix sums, so a window costs the same at any
length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000  # text handled at a time within a task; a longer text is handled alone

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(seed: int, lower: bool) -> np.ndarray:
    codes = np.random.default_rng(seed).integers(1, 1 << 64, size=256, dtype=np.uint64)
    return codes[_LOWER] if lower else codes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, seed: int = 1) -> np.ndarray:
    """Hash of each byte span; equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(seed, lower)[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries, one per start; runs may cross texts."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    salted = mix(hashes + np.uint64(seed)) if seed else hashes
    np.cumsum(salted * _power(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power(_BASE_INVERSE, len(sums) - size))


class TextSlice:
    """Some rows of a text column: their bytes, and where each text begins and ends."""

    def __init__(self, first_row: int, texts: pa.Array):
        self.first_row = first_row
        self.rows = len(texts)
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and for each text (and after the last) the index of its first word."""
        inside = _IS_WORD[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column into runs of rows of at most ``limit`` bytes, or of one longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + limit, side="right")) - 1)
        yield TextSlice(begin, texts.slice(begin, end - begin))
        begin = end


def rows_of(counts_from: np.ndarray) -> np.ndarray:
    """Row number of each entry, given each row's first entry and the total at the end."""
    return np.repeat(np.arange(len(counts_from) - 1), np.diff(counts_from))


def group_ids(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal (row, value) entries alike: (first entry of each group, group of each entry)."""
    keys = mix(values + mix(rows.astype(np.uint64) + np.uint64(1)))
    _, first, member = np.unique(keys, return_index=True, return_inverse=True)
    return first, member


def map_texts(
    df: DataFrame,
    fn: Callable[[TextSlice, pa.RecordBatch], dict[str, np.ndarray | pa.Array | list]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``fn`` to bounded slices of the ``text`` column, within the tasks that hold the rows.

    ``fn`` gets a slice and the same rows of the other columns, and returns
    the columns of ``schema`` by name, with any number of rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                out = fn(part, batch.slice(part.first_row, part.rows))
                arrays = [x.cast(f.type) if isinstance(x := out[f.name], pa.Array) else pa.array(x, type=f.type) for f in arrow_schema]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to fold ``fold`` of ``folds``, dealt by the CRC-32 of its key written as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
