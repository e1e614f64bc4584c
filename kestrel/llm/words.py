"""64-bit hashes of the words of many texts at once, on whole Arrow buffers.

A word is a longest run of bytes other than ASCII white space (space and 0x09-0x0D). Each
byte maps to a random 64-bit number; a word's hash is the polynomial of these numbers in a
fixed odd base modulo 2**64, taken from running sums over the buffer, then mixed. Equal words
have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16  # Arrays of 64-bit numbers over a block stay in a core's cache.
SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    if n > 1:
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return out


_CACHE: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= BLOCK_BYTES:
        if "up" not in _CACHE:
            _CACHE["up"], _CACHE["down"] = _powers(BASE, BLOCK_BYTES), _powers(INVERSE, BLOCK_BYTES)
        return _CACHE["up"][:n], _CACHE["down"]
    return _powers(BASE, n), _powers(INVERSE, n)  # one word longer than a block


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and each text's offsets in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has a few MB of text in column ``text``, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = text_buffer(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words end where their text ends."""
    solid = (data - np.uint8(9) > 4) & (data != 32)  # unsigned: bytes under 9 wrap around
    before = np.empty_like(solid)
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.empty_like(solid)
    after[:-1] = solid[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return starts, np.flatnonzero(solid & ~after) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash of each word given by its start and end; ``fold_case`` makes A-Z equal a-z."""
    codes = FOLDED_CODES if fold_case else BYTE_CODES
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        high = ends[upto - 1]
        up, down = _power_tables(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up, out=sums[1:])
        first, last = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[last] - sums[first]) * down[first]
        done = upto
    return mix(out)


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin in them.

    Text ``i`` has the words ``[bounds[i], bounds[i + 1])``.
    """
    data, offsets = text_buffer(texts)
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends, fold_case), np.searchsorted(starts, offsets)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins in a sorted array, and how long it is."""
    edges = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=edges[1:-1])
    at = np.flatnonzero(edges)
    return at[:-1], at[1:] - at[:-1]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; a shorter text has one shingle of all its words."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    out = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(BASE) + hashes[k : n - width + 1 + k]
    return mix(out)
