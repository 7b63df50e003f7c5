"""Find long strings that occur more than once in a set of texts, on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

START = 8


def _suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of every suffix, and the first ``START`` symbols of each as one number.

    0 ends a text.  Suffixes are told apart by twice as many symbols in each step;
    those that meet the end of their text are in the order of the texts.
    """
    n = len(symbols)
    padded = np.concatenate((symbols, np.zeros(START, np.uint8)))
    head, alive = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(START):
        symbol = padded[k : k + n]
        head = (head << np.uint64(8)) | np.where(alive, symbol, 0).astype(np.uint64)
        alive &= symbol != 0
    order = np.argsort(head, kind="stable")
    placed = head[order]
    first = np.ones(n, bool)
    first[1:] = (placed[1:] != placed[:-1]) | (placed[1:] & np.uint64(255) == 0)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    alone = first & np.append(first[1:], True)
    open_ = order[~alone]
    step = START
    while len(open_):
        pair = (rank[open_] << 32) | rank[open_ + step]
        by = np.argsort(pair)
        pair, open_ = pair[by], open_[by]
        place = np.arange(len(pair))
        group = np.ones(len(pair), bool)
        group[1:] = pair[1:] >> 32 != pair[:-1] >> 32
        first = np.ones(len(pair), bool)
        first[1:] = pair[1:] != pair[:-1]
        within = np.maximum.accumulate(np.where(first, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        rank[open_] = (pair >> 32) + within
        open_ = open_[~(first & np.append(first[1:], True))]
        step *= 2
    return rank, head


def repeated_positions(raw: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """For each byte of ``raw``, whether the ``length`` bytes from there occur elsewhere too.

    ``at`` says where the texts in ``raw`` start; strings do not cross texts.

    Suffixes with a common start are neighbours in the sorted order, as one interval.
    Breadth first, each interval is extended to the left by every symbol that the
    transform shows before it.  The right edge of a new interval, if not met before,
    parts two neighbours that share one symbol less than the interval's string: so
    common prefixes come out in rising order.  The search stops at ``length``; edges
    not met by then part neighbours that share ``length`` symbols or more.
    UTF-8 has no byte 255, so all bytes move up by one to make room for the end mark.
    """
    sizes = np.diff(at)
    shift = np.repeat(np.arange(len(sizes)), sizes)
    symbols = np.zeros(len(raw) + len(sizes), np.uint8)
    symbols[np.arange(len(raw)) + shift] = raw + 1
    n = len(symbols)
    rank, head = _suffix_ranks(symbols)
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    before = symbols[suffix - 1]
    to_left = rank[suffix - 1]

    met = np.zeros(n + 1, bool)
    met[[0, n]] = True
    heads = head[suffix]
    new = np.flatnonzero((heads[1:] != heads[:-1]) | (heads[1:] & np.uint64(255) == 0)) + 1
    met[new] = True
    edges = np.concatenate(([0], new, [n]))
    low, high = edges[:-1], edges[1:]
    last = heads[low]
    following = np.append(last[1:], np.uint64(0))
    near = (last >> np.uint64(8) & np.uint64(255) != 0) & (last >> np.uint64(8) == following >> np.uint64(8))
    low, high = low[near], high[near]
    for _ in range(START + 1, length + 1):
        if not len(low):
            break
        width = high - low
        owner = np.repeat(np.arange(len(low)), width)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width) + low[owner]
        symbol = before[place]
        inside = symbol > 0
        found = np.sort((owner[inside] << 32) | to_left[place[inside]])
        owner, left = found >> 32, found & 0xFFFFFFFF
        symbol = symbols[suffix[left]]
        first = np.ones(len(left), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1])
        starts = np.flatnonzero(first)
        low, high = left[starts], left[np.append(starts[1:], len(left)) - 1] + 1 if len(starts) else left[starts]
        fresh = ~met[high]
        low, high = low[fresh], high[fresh]
        met[high] = True
    shared = np.flatnonzero(~met)
    repeated = np.zeros(n, bool)
    repeated[suffix[shared]] = True
    repeated[suffix[shared - 1]] = True
    return repeated[np.arange(len(raw)) + shift]
