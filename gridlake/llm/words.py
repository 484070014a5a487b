"""Hashes of words and word n-grams, computed on whole Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A to Z count as a to z.  A word's 64-bit hash depends
on its bytes alone, so every machine and run agrees on it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**64 - 1, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _WINDOW), _powers(_INVERSE, 2 * _WINDOW)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins (null: empty)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    begin = np.frombuffer(offsets, np.int64 if wide else np.int32)
    begin = begin[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[begin[0]:begin[-1]], begin - begin[0]


def _windows(data: np.ndarray, begin: np.ndarray):
    """Stretches of about _WINDOW bytes that cut no word."""
    at, total = 0, len(data)
    while at < total:
        size = _WINDOW
        while True:
            end = min(at + size, total)
            if end == total:
                break
            text = begin[np.searchsorted(begin, end, "right") - 1]
            gap = np.flatnonzero(_SPACE[data[max(at, text):end]])
            cut = max(at, text) + gap[-1] + 1 if len(gap) else text
            if cut > at:
                end = int(cut)
                break
            size *= 2
        yield at, end
        at = end


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word."""
    global _UP, _DOWN
    data, begin = text_bytes(texts)
    hashes, starts = [], []
    for a, b in _windows(data, begin):
        part = data[a:b]
        space = _SPACE[part]
        before, after = np.ones(len(part), bool), np.ones(len(part), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        edge = begin[np.searchsorted(begin, a):np.searchsorted(begin, b)] - a
        before[edge] = True
        after[edge[edge > 0] - 1] = True
        first, last = np.flatnonzero(~space & before), np.flatnonzero(~space & after)
        if len(part) > len(_UP):
            _UP, _DOWN = _powers(_BASE, 2 * len(part)), _powers(_INVERSE, 2 * len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _UP[:len(part)], out=total[1:])
        hashes.append(mix((total[last + 1] - total[first]) * _DOWN[first]))
        starts.append(first + a)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(begin), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begin)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n words in a row, whatever text they belong to."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size = len(words) - n + 1
    out = words[:size].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += words[k:k + size]
    return mix(out)


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text, sorted, and where each text's begin.

    A text of fewer than n words has its whole sequence as one shingle; a text
    without words has none.
    """
    grams = ngram_hashes(words, n)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            sets.append(mix(ngram_hashes(words[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(grams[:0])
    begin = np.zeros(len(first), np.int64)
    np.cumsum([len(s) for s in sets], out=begin[1:])
    return (np.concatenate(sets) if sets else grams[:0]), begin
