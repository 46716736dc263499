"""Hashes of words and word sequences, computed over whole Arrow columns with numpy.

A *symbol table* maps each byte to the byte that counts for it, with ``BREAK`` for
bytes that separate words: one table keeps words as written, others fold
letter case or drop punctuation.  A word's hash depends on its symbols only, so
equal words have equal hashes in every document, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Marks separators: no UTF-8 text holds this byte.
BREAK = 255
BLANKS = (32, 9, 10, 11, 12, 13)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _symbols(separators, fold_case: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if fold_case:
        table[65:91] += 32
    table[list(separators)] = BREAK
    return table


#: Words are runs without white space, as written.
AS_WRITTEN = _symbols(BLANKS, fold_case=False)
#: The same with A-Z read as a-z.
FOLDED = _symbols(BLANKS, fold_case=True)
#: Runs of letters and digits only, A-Z read as a-z; every non-ASCII character counts as a letter.
PLAIN = _symbols([b for b in range(128) if not chr(b).isalnum()], fold_case=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``max_bytes`` of text each, to bound memory."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each text starts in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, symbols: np.ndarray, n_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more entry ends the last text).

    With ``n_bytes``, only so many bytes at the beginning of each word count.
    """
    data, offsets = text_bytes(texts)
    symbol = symbols[data]
    inside = symbol != BREAK
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    at = np.flatnonzero(inside)
    heads = np.flatnonzero(begins[at])
    if not len(heads):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(heads, append=len(at))
    place = np.arange(len(at)) - np.repeat(heads, lengths)
    keys = BYTE_KEYS[symbol[at]] * powers(BASE, int(lengths.max()))[place]
    if n_bytes is not None:
        keys[place >= n_bytes] = 0
    hashes = np.add.reduceat(keys, heads)
    return mix(hashes), np.searchsorted(at[heads], offsets)


def sequences(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``n`` consecutive words inside one text, hashed with a rolling polynomial.

    Returns the hashes, the index of each run's first word, and the index of
    each text's first run (with a closing entry).
    """
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), bounds
    at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], counts)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    return mix((sums[at + n] - sums[at]) * powers(BASE_INVERSE, len(hashes))[at]), at, bounds
