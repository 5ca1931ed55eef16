"""Suffix sorting in two stages, and common prefixes of neighbours, for blocks of a few hundred kB."""

from __future__ import annotations

import numpy as np

#: Ends every text of a block. UTF-8 never has this byte, so no common prefix runs from one text into the next.
END = b"\xff"


def suffix_array(block: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes of `block`, in the order of their first `depth` bytes at least.

    Only suffixes smaller than their successor (the suffix one byte further)
    are sorted by comparison. Each of the others begins with a byte that is no
    smaller than the next one, so scanning the buckets of first bytes from the
    lowest up meets its successor before its own place is due; the scan drops
    it at the head of its bucket.
    """
    text = np.frombuffer(block, np.uint8)
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # Smaller than the successor: the next different byte is larger. The last suffix is larger than the empty one.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    upward = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    smaller = np.repeat(upward, np.diff(np.append(-1, change)))
    starts = np.flatnonzero(smaller)
    pairs = text[starts].astype(np.uint16) << 8 | text[starts + 1]  # sorted pair by pair, few keys are held at a time
    starts, pairs = starts[order := np.argsort(pairs, kind="stable")], pairs[order]
    groups = np.split(starts, np.flatnonzero(pairs[1:] != pairs[:-1]) + 1)
    directly = np.array([i for group in groups for i in sorted(group.tolist(), key=lambda i: block[i : i + depth])], np.int64)
    sorted_ends = np.searchsorted(text[directly], np.arange(257))
    heads: list[list[np.ndarray]] = [[] for _ in range(256)]
    heads[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        own = heads[byte]
        for found in own:  # grows while a run of this byte goes back through the text
            before = found[found > 0] - 1
            if len(before := before[(text[before] == byte)]):
                own.append(before)
        bucket = np.concatenate([*own, directly[sorted_ends[byte] : sorted_ends[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else []
        for part in np.split(before, cuts[1:]) if len(first) else []:
            heads[text[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(block: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix but the first in `order`, the bytes it shares with the one before, `depth` at most."""
    padded = np.frombuffer(block + bytes(depth), np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    shared = np.empty(max(0, len(order) - 1), np.int64)
    for at in range(0, len(shared), 4096):
        differ = rows[order[at : at + 4096][: len(shared) - at]] != rows[order[at + 1 : at + 4097]]
        shared[at : at + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return np.minimum(shared, len(block) - np.maximum(order[1:], order[:-1]))
