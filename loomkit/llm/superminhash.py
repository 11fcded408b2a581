"""SuperMinHash signatures, vectorised over many sets at once.

Every element visits the signature's slots in its own pseudorandom order; at
visit ``i`` it offers a value in [i, i + 1).  A slot keeps the smallest offer.
The orders tie the slots together, which gives a lower variance than
independent hashes, and a set is finished as soon as none of its slots can
still improve: after one or two visits for long texts."""

from __future__ import annotations

import numpy as np

from loomkit.llm.hashing import mix

#: Elements whose visiting orders are held in memory at once.
ELEMENTS = 65_536
_STEP = 0x9E3779B97F4A7C15


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` 64-bit values per set of distinct element hashes
    (``slots`` at most 256).  Two sets agree in a slot with probability equal
    to their Jaccard similarity.  An empty set gives the largest value in
    every slot."""
    out = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    group: list[tuple[int, np.ndarray]] = []
    size = 0
    for i, items in enumerate(sets):
        for start in range(0, len(items), ELEMENTS):
            part = items[start:start + ELEMENTS]
            if group and size + len(part) > ELEMENTS:
                _offer(group, out)
                group, size = [], 0
            group.append((i, part))
            size += len(part)
    if group:
        _offer(group, out)
    return out


def _offer(group: list[tuple[int, np.ndarray]], out: np.ndarray) -> None:
    slots = out.shape[1]
    low = np.full((len(group), slots), np.iinfo(np.uint64).max, np.uint64)
    flat = low.reshape(-1)
    items = np.concatenate([part for _, part in group])
    owner = np.repeat(np.arange(len(group)), [len(part) for _, part in group])
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(items), 1))
    rows = np.arange(len(items))
    for visit in range(slots):
        draw = mix(items + np.uint64((visit + 1) * _STEP % 2**64))
        pick = visit + ((draw & np.uint64(0xFFFF)) * np.uint64(slots - visit)
                        >> np.uint64(16)).astype(np.int64)
        slot = order[rows, pick]
        order[rows, pick] = order[rows, visit]
        offer = (draw >> np.uint64(8)) | (np.uint64(visit) << np.uint64(56))
        np.minimum.at(flat, owner * slots + slot, offer)
        open_sets = low.max(axis=1) >= np.uint64(visit + 1) << np.uint64(56)
        if visit + 1 == slots or not open_sets.any():
            break
        going = open_sets[owner]
        if not going.all():
            items, owner, rows = items[going], owner[going], rows[going]
    for k, (i, _) in enumerate(group):
        np.minimum(out[i], low[k], out=out[i])


def band_keys(signature: np.ndarray, bands: int, width: int) -> np.ndarray:
    """One 64-bit key per band of ``width`` slots, for every signature row."""
    parts = signature[:, :bands * width].reshape(len(signature), bands, width)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(width):
        key = mix(key + parts[:, :, i])
    return key.view(np.int64)
