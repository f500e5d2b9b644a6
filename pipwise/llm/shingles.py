"""Word-shingle sets of texts as sorted 64-bit hashes, computed for many texts at a time."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Tables:
    up = _powers(_BASE, 1)
    down = up


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in ``data`` (bytes)."""
    if len(data) > len(_Tables.up):
        _Tables.up, _Tables.down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    gap = np.empty(len(data) + 2, bool)
    gap[0] = gap[-1] = True
    gap[1:-1] = _SPACE[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _Tables.up[: len(data)], out=total[1:])
    return start, mixed((total[end] - total[start]) * _Tables.down[start] + (end - start).astype(np.uint64))


def shingle_sets(texts: list[str | None], n: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``n`` words, A-Z in lower case.

    A text with fewer words has its whole sequence as its one shingle; a null text or one
    without words has none.
    """
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        part, size = [], 0
        while at < len(texts) and (not part or size < _CHUNK):
            part.append((texts[at] or "").encode("utf-8", "replace").lower())
            size += len(part[-1]) + 1
            at += 1
        start, word = _word_hashes(np.frombuffer(b" ".join(part), np.uint8))
        begins = np.cumsum([0] + [len(p) + 1 for p in part])
        first = np.searchsorted(start, begins)
        runs = np.zeros(max(len(word) - n + 1, 0), np.uint64)
        for k in range(n if len(runs) else 0):
            runs += word[k : k + len(runs)] * _PLACE[k]
        runs = mixed(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= n:
                out.append(np.unique(runs[a : b - n + 1]))
            elif b > a:
                out.append(mixed(np.array([(word[a:b] * _PLACE[: b - a]).sum() + np.uint64(b - a)], np.uint64)))
            else:
                out.append(np.zeros(0, np.uint64))
    return out
