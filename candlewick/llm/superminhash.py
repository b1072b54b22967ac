"""SuperMinHash signatures: one correlated permutation of the slots per element.

Element ``x`` visits the slots in a random order of its own; its ``j``-th
visit offers the rank ``j + u`` with ``u`` uniform in [0, 1).  A slot keeps
the least rank.  Ranks of one element differ in every slot, which lowers the
estimator's variance against independent hashes, and a set is finished as
soon as no slot can still be improved by the next visit.
"""

from __future__ import annotations

import numpy as np

from candlewick.llm.shingles import mix64

_OPEN = np.uint64((1 << 64) - 1)
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def signatures(hashes: np.ndarray, rows: np.ndarray, n_rows: int, slots: int = 128) -> np.ndarray:
    """``n_rows x slots`` ranks as integers (``j`` above, ``u`` in the low 32 bits).

    ``hashes`` are the distinct elements of each row's set.  A row without
    elements keeps the greatest value in every slot.
    """
    ranks = np.full(n_rows * slots, _OPEN, np.uint64)
    order = None
    for j in range(slots):
        if not len(hashes):
            break
        draw = mix64(hashes + np.uint64((j + 1) * 0xD1342543DE82EF95 & (1 << 64) - 1))
        swap = j + (((draw >> _32) * np.uint64(slots - j)) >> _32).astype(np.int64)
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(hashes), 1))
        each = np.arange(len(hashes))
        slot = order[each, swap]
        order[each, swap] = order[:, j]
        np.minimum.at(ranks, rows * slots + slot, (np.uint64(j) << _32) | (draw & _LOW))
        worst = ranks.reshape(n_rows, slots).max(axis=1) >> _32
        live = worst[rows] > j
        if not live.all():
            hashes, rows, order = hashes[live], rows[live], order[live]
    return ranks.reshape(n_rows, slots)


def band_hashes(ranks: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of neighbouring slots, different between bands."""
    width = ranks.shape[1] // bands
    parts = ranks[:, : bands * width].reshape(len(ranks), bands, width)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(width):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key
