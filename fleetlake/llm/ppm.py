"""Prediction by partial matching over byte contexts, with frozen statistics.

A byte is predicted from the bytes before it: first from the longest context that the
training text has, and when the byte never followed there, the model escapes to the
next shorter context, whose prediction excludes the bytes that the longer one already
ruled out.  In a context seen T times, a byte that followed n times has probability
(n - 1/2) / T; the rest is the escape probability.  All levels are NumPy tables, so
whole batches of text are scored at once.
"""

from __future__ import annotations

import numpy as np

#: Bytes of context; with the predicted byte they fit into one 64-bit key.
ORDER = 5
#: Stands before and after every text.
END = b"\n"
BLOCK = 1 << 20


def normal(text: bytes) -> bytes:
    """ASCII lower case, one space after every word, then the end mark."""
    words = text.lower().split()
    return b" ".join(words) + b" " + END if words else END


def keys(texts: bytes, before: bytes = END * ORDER) -> np.ndarray:
    """For each byte, a number made of its ``ORDER`` predecessors and itself (lowest)."""
    data = np.frombuffer(before + texts, np.uint8)
    n = len(texts)
    out = np.zeros(n, np.uint64)
    for start in range(0, n, BLOCK):
        part = out[start:start + BLOCK]
        for back in range(ORDER, -1, -1):
            at = start + ORDER - back
            part <<= np.uint64(8)
            part |= data[at:at + len(part)]
    return out


def mask(order: int) -> np.uint64:
    return np.uint64((1 << 8 * (order + 1)) - 1)


def text_keys(texts: bytes, lengths: np.ndarray) -> np.ndarray:
    """``keys`` of joined texts, each of which starts with no context from the one before it."""
    out = keys(texts)
    ends = np.cumsum(lengths)
    blank = np.uint64(int.from_bytes(END * (ORDER + 1), "big"))
    for order in range(ORDER):
        at = ends - lengths + order
        at = at[at < ends]
        out[at] = out[at] & mask(order) | blank & ~mask(order)
    return out


class Table:
    """Values by 64-bit key: open addressing, looked up for whole arrays."""

    def __init__(self, names: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(names)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.names, self.values = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits, np.float32)
        at, rest = self.slots(names), np.arange(len(names))
        while len(rest):
            free = self.names[at[rest]] == ~np.uint64(0)
            _, first = np.unique(at[rest[free]], return_index=True)
            placed = rest[free][first]
            self.names[at[placed]], self.values[at[placed]] = names[placed], values[placed]
            rest = np.setdiff1d(rest, placed)
            at[rest] = at[rest] + 1 & self.last

    def slots(self, names: np.ndarray) -> np.ndarray:
        return (names * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def get(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values, and the places whose key isn't there."""
        at = self.slots(names)
        out, found = self.values[at], self.names[at]
        open_ = np.flatnonzero(found != names)
        missing = []
        while len(open_):
            gone = self.names[at[open_]] == ~np.uint64(0)
            missing.append(open_[gone])
            open_ = open_[~gone]
            at[open_] = at[open_] + 1 & self.last
            hit = self.names[at[open_]] == names[open_]
            out[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit]
        return out, np.concatenate(missing) if missing else open_


class ContextModel:
    """Tables for contexts of 0 to ``ORDER`` bytes.

    ``levels[k]`` holds for contexts of k bytes: the sorted keys (context and byte), how
    often each occurred, and how often its context did.  Rare keys may be left out at
    any level (their share then counts as escape), but a key that is there must be
    there at all shorter levels too.  The shortest levels can be those of another model,
    whose texts include this one's.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], shorter: list[dict[str, np.ndarray]] = ()):
        self.levels = list(shorter)
        below = self.levels[-1] if self.levels else None
        for order, (grams, counts, totals) in enumerate(levels, len(self.levels)):
            contexts, first, owner = np.unique(grams >> np.uint64(8), return_index=True, return_inverse=True)
            total = totals[first].astype(float)
            kept, kinds = np.bincount(owner, counts, len(contexts)), np.bincount(owner, minlength=len(contexts))
            level = {"grams": grams, "counts": counts.astype(float), "contexts": contexts,
                     "total": total, "kept": kept, "kinds": kinds, "escape": total - kept + kinds / 2}
            if below is not None:
                at = np.searchsorted(below["grams"], grams & mask(order - 1))
                ruled_out = np.bincount(owner, below["counts"][at], len(contexts))
                up = np.searchsorted(below["contexts"], contexts & mask(order - 2) if order > 1 else contexts & np.uint64(0))
                level["next_total"] = np.maximum(below["total"][up] - ruled_out, 0)
                level["next_escape"] = np.maximum(
                    level["next_total"] - (below["kept"][up] - ruled_out) + (below["kinds"][up] - kinds) / 2, 0)
            self.levels.append(level)
            below = level
        top = self.levels[-1]
        owner = np.searchsorted(top["contexts"], top["grams"] >> np.uint64(8))
        self.direct = Table(top["grams"], np.log10((top["counts"] - 0.5) / top["total"][owner]))
        self.unseen = -np.log10(max(1, 256 - len(self.levels[0]["grams"])))

    def costs(self, names: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability, from ``keys``."""
        out, rest = self.direct.get(names)
        if not len(rest):
            return out
        total, escape, cost = np.full(len(rest), -1.0), np.zeros(len(rest)), np.zeros(len(rest))
        going = np.arange(len(rest))
        for order in range(ORDER, -1, -1):
            level = self.levels[order]
            if not len(going) or not len(level["grams"]):
                continue
            name = names[rest[going]] & mask(order)
            at = np.minimum(np.searchsorted(level["contexts"], name >> np.uint64(8)), len(level["contexts"]) - 1)
            here = level["contexts"][at] == name >> np.uint64(8)
            at, name, i = at[here], name[here], going[here]
            first = total[i] < 0
            t, e = np.where(first, level["total"][at], total[i]), np.where(first, level["escape"][at], escape[i])
            gram = np.minimum(np.searchsorted(level["grams"], name), len(level["grams"]) - 1)
            hit = level["grams"][gram] == name
            cost[i[hit]] += np.log10((level["counts"][gram[hit]] - 0.5) / t[hit])
            t, e, at, on = t[~hit], e[~hit], at[~hit], i[~hit]
            some = t > 0  # nothing is left to predict if every byte is ruled out
            cost[on[some]] += np.log10(e[some] / t[some])
            if order:
                total[on], escape[on] = level["next_total"][at], level["next_escape"][at]
            done = np.zeros(len(rest), bool)
            done[i[hit]] = True
            going = going[~done[going]]
        cost[going] += self.unseen
        out[rest] = cost
        return out


def word_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` of words, each with a space after it and no context from before it, and whose they are."""
    gap = b" " + END * ORDER
    data = gap.join(words) + b" " if words else b""
    own = np.frombuffer(data, np.uint8) != END[0]
    return keys(data)[own], np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1)


def count(names: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their numbers; sorts ``names`` in place if there are no weights."""
    if weights is None:
        names.sort()
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else np.zeros(0, np.int64)
        return names[first], np.diff(np.append(first, len(names)))
    distinct, at = np.unique(names, return_inverse=True)
    return distinct, np.bincount(at, weights).astype(np.int64)


def count_levels(grams: np.ndarray, counts: np.ndarray, shortest: int, longest: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The levels of a ``ContextModel`` between two orders, from keys that are at least as long."""
    levels = []
    for order in range(longest, shortest - 1, -1):
        grams, counts = count(grams & mask(order), counts)
        _, owner = np.unique(grams >> np.uint64(8), return_inverse=True)
        levels.append((grams, counts, np.bincount(owner, counts)[owner] if len(grams) else counts))
    return levels[::-1]


def fit_words(words: dict[bytes, int]) -> ContextModel:
    """A model of words that fit into memory, with the number of times each occurs."""
    names, owner = word_keys(list(words))
    counts = np.fromiter(words.values(), np.int64, len(words))[owner]
    return ContextModel(count_levels(names, counts, 0, ORDER))
