"""Byte-pair encoding and decoding by speculation and verification.

Every new word is first cut greedily into the longest vocabulary entries.  That
proposal is what exact merging yields if, and only if, no merge would cross the
border of two neighbouring entries, so one vectorised lookup over all adjacent
pairs of a batch verifies it.  Only words with a failing pair are merged exactly.

The tokenizer file is a ``tokenizers`` JSON file whose model is BPE with an
end-of-word suffix, split into words by a pattern (white space is dropped).
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fleetlake.llm.texts import WordMemo, text_slices
from fleetlake.session import ship_package

#: White space of the split pattern: Unicode's White_Space property.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


#: The rank of a pair that never merges.
NEVER = np.iinfo(np.int32).max
#: Words of more letters are merged one by one; merging all words at once takes a pass over them for each merge.
LONG_WORD = 500


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def slices(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Parts of an array of ids, each up to one of ``ends``, as little-endian unsigned 32-bit numbers."""
    data, cuts = ids.astype("<u4").tobytes(), (4 * ends).tolist()
    return [data[a:b] for a, b in zip([0, *cuts], cuts)]


class WordBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in (self.ids | self.special).items():
            self.tokens[i] = token
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        codes = np.array([a * self.size + b for a, b in self.ranks], np.int64)
        order = np.argsort(codes)
        self.codes = np.append(codes[order], np.iinfo(np.int64).max)
        self.merges = np.array([*self.ranks.values(), (NEVER, -1)])[np.append(order, len(order))]
        self.reach: dict[str, int] = {}  # the longest entry that begins with these three letters
        self.longest = max(map(len, self.ids))
        for token in self.ids:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = pattern.replace("\\s", SPACE)
        self.split_any = regex.compile(pattern).findall
        self.split_ascii = re.compile(pattern.replace("\\p{L}", "a-z").replace("\\p{N}", "0-9")).findall
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        self.letters = dict(enumerate(byte_letters()))
        # The ids of single letters by code point, within a word and at its end.
        self.inner, self.final = np.full((2, 0x200), -1, np.int64)
        for letter in self.letters.values():
            self.inner[ord(letter)], self.final[ord(letter)] = self.ids[letter], self.ids[letter + self.end]
        self.known = np.zeros(0, np.int64)  # adjacent pairs seen so far, sorted, and whether each may stand
        self.stands = np.zeros(0, bool)

    def pieces(self, word: bytes) -> list[str | int]:
        """The byte-level strings that merging works on; a special token comes as its id."""
        if word.isascii():
            text = word.decode("ascii")
            if self.split_special and "<" in text:
                parts = self.split_special(text)
                if len(parts) > 1:
                    return [y for x in parts if x for y in ([self.special[x]] if x in self.special else self.pieces(x.encode()))]
            parts = self.split_ascii(text.lower())
            if text.isprintable():
                return parts
            return [p.encode().decode("latin-1").translate(self.letters) for p in parts]
        text = word.decode("utf-8", "replace")
        parts = self.split_special(text) if self.split_special else [text]
        if len(parts) > 1:
            return [y for x in parts if x for y in ([self.special[x]] if x in self.special else self.pieces(x.encode()))]
        # Lower case is taken letter by letter, so a sigma never gets its final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [p.encode().decode("latin-1").translate(self.letters) for p in self.split_any(text)]

    def propose(self, piece: str) -> list[int]:
        """The longest entry at each place; the last one must carry the end-of-word suffix."""
        found, at, get, reach, whole = [], 0, self.ids.get, self.reach.get, piece + self.end
        last, tail = len(piece) - 1, len(whole) - self.longest
        while at < tail or (token := get(whole[at:])) is None:
            to = min(last, at + reach(piece[at:at + 3], 2))
            while (token := get(piece[at:to])) is None:
                to -= 1
            found.append(token)
            at = to
        found.append(token)
        return found

    def merge(self, words: list[str], whole: np.ndarray | bool = True) -> list[bytes]:
        """Exact merging of every word at once; the ids come as in ``encode_words``.

        Each step replaces, in every word, the best-ranked pair of neighbours at all
        its places from left to right, until no word has a pair left that merges.
        Where ``whole`` is false, the string is a part that doesn't end its word.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ends = np.cumsum(sizes) - 1
        symbols = self.inner[letters]
        symbols[ends] = np.where(whole, self.final[letters[ends]], symbols[ends])
        owner = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_owners = [], []
        while len(symbols):
            at = np.searchsorted(self.codes, symbols[:-1] * self.size + symbols[1:])
            fits = (self.codes[at] == symbols[:-1] * self.size + symbols[1:]) & (owner[1:] == owner[:-1])
            ranks = np.append(np.where(fits, self.merges[at, 0], NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(owner))))
            done = best == NEVER
            done_symbols.append(symbols[done])
            done_owners.append(owner[done])
            chosen = np.flatnonzero((ranks == best) & ~done)
            # In a run such as "aaa" every second place overlaps the one before.
            run = np.cumsum(np.append(True, np.diff(chosen) > 1)) if len(chosen) else chosen
            first = np.flatnonzero(np.append(True, np.diff(run) > 0)) if len(chosen) else chosen
            chosen = chosen[(chosen - chosen[first][run - 1]) % 2 == 0] if len(chosen) else chosen
            symbols[chosen] = self.merges[at[chosen], 1]
            keep = ~done
            keep[chosen + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        symbols, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_owners, owner])
        order = np.argsort(owner, kind="stable")
        cuts = np.cumsum(np.bincount(owner, minlength=len(words)))
        return slices(symbols[order], cuts)

    def merge_long(self, word: str) -> bytes:
        """Exact merging of one long word: pairs wait in a heap, so the work hardly grows faster than the word."""
        symbols = [*self.inner[np.frombuffer(word.encode("utf-32-le"), "<u4")].tolist()[:-1], int(self.final[ord(word[-1])]), -1]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        get, none = self.ranks.get, (NEVER, -1)
        waiting = [(get(pair, none)[0], i) for i, pair in enumerate(pairwise(symbols))]
        waiting = [w for w in waiting if w[0] != NEVER]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            found, merged = get((symbols[i], symbols[j]), none) if symbols[i] >= 0 else none
            if found != rank:
                continue  # one of the two has merged with another neighbour
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and (found := get((symbols[left], symbols[right]), none)[0]) != NEVER:
                    heappush(waiting, (found, left))
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Exact merging of whole words, long ones one by one."""
        short = iter(self.merge([w for w in words if len(w) <= LONG_WORD]))
        return [self.merge_long(w) if len(w) > LONG_WORD else next(short) for w in words]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours stands as it is; ``right`` is -1 for a token alone."""
        codes = left * (self.size + 1) + right + 1
        new = np.setdiff1d(codes, self.known)
        if len(new):
            pairs = [[x for x in (code // (self.size + 1), code % (self.size + 1) - 1) if x >= 0] for code in new.tolist()]
            joined = ["".join([self.tokens[t] for t in pair]) for pair in pairs]
            whole = np.array([len(x) > len(self.end) and x.endswith(self.end) for x in joined])
            merged = self.merge([x.removesuffix(self.end) if w else x for x, w in zip(joined, whole)], whole)
            stands = [ids == np.array(pair, "<u4").tobytes() for ids, pair in zip(merged, pairs)]
            known, stands = np.concatenate([self.known, new]), np.concatenate([self.stands, stands])
            order = np.argsort(known)
            self.known, self.stands = known[order], stands[order].astype(bool)
        return self.stands[np.searchsorted(self.known, codes)]

    def verified(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece: the proposal where it stands, else exact merging."""
        if len(self.known) > 2_000_000:
            self.known, self.stands = self.known[:0], self.stands[:0]
        proposals = [self.propose(piece) for piece in pieces]
        sizes = np.fromiter(map(len, proposals), np.int64, len(proposals))
        left = np.fromiter(chain.from_iterable(proposals), np.int64, sizes.sum())
        ends = np.cumsum(sizes) - 1
        right = np.append(left[1:], -1)
        right[ends] = -1
        tested = np.ones(len(left), bool)
        tested[ends] = sizes == 1  # the last token of several is tested with the one before
        good = np.ones(len(left), bool)
        good[tested] = self.compatible(left[tested], right[tested])
        failing = np.unique(np.repeat(np.arange(len(sizes)), sizes)[~good]).tolist()
        ids = slices(left, ends + 1)
        for k, exact in zip(failing, self.merge_words([pieces[k] for k in failing])):
            ids[k] = exact
        return ids

    def encode_words(self, words: list[bytes], speculate: bool = True) -> list[bytes]:
        """The ids of each word (without white space) as little-endian unsigned 32-bit numbers.

        Without ``speculate``, every piece is merged exactly.  The ids are the same;
        which way is faster depends on how many proposals stand.
        """
        cut = [self.pieces(word) for word in words]
        pieces = list({p for parts in cut for p in parts if isinstance(p, str)})
        ids: dict[str | int, bytes] = {i: np.array([i], "<u4").tobytes() for i in self.special.values()}
        if pieces:
            ids.update(zip(pieces, self.verified(pieces) if speculate else self.merge_words(pieces)))
        return [ids[parts[0]] if len(parts) == 1 else b"".join([ids[p] for p in parts]) for parts in cut]

    def encode(self, text: bytes) -> list[int]:
        return np.frombuffer(b"".join(self.encode_words(text.split())), "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens, joined by spaces: the file names no decoder."""
        return " ".join(self.tokens[i] for i in ids)


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """One encoder per Python process."""
    return WordBpe(path)


@lru_cache(maxsize=2)
def token_ids_memo(path: str) -> WordMemo:
    """Word to its ids as little-endian unsigned 32-bit bytes; it outlives a task."""
    return WordMemo(partial(load(path).encode_words, speculate=False))


@lru_cache(maxsize=2)
def rendered_memo(path: str) -> WordMemo:
    """Word to its number of ids, their decimal text and its decoded text; it outlives a task."""
    bpe = load(path)

    def render(words: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
        for packed in bpe.encode_words(words):
            ids = np.frombuffer(packed, "<u4").tolist()
            yield len(ids), " ".join(map(str, ids)).encode(), bpe.decode(ids).encode()

    return WordMemo(render, 400_000)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every whole text.

    The digests are those of the decimal ids joined by one space and of the decoded
    text.  Null texts count as empty; repeated rows give repeated results; an empty
    table gives an empty one.  ``tokenizer`` is a file that every node can read.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = rendered_memo(tokenizer)
        for rows, texts in text_slices(batches):
            split = [t.split() for t in texts]
            memo.learn(split)
            counts, ids, decoded = [], [], []
            for words in split:
                found = [x for x in map(memo.__getitem__, words) if x[0]]
                n, numbers, tokens = zip(*found) if found else ((), (), ())
                counts.append(sum(n))
                ids.append(hashlib.sha256(b" ".join(numbers)).hexdigest())
                decoded.append(hashlib.sha256(b" ".join(tokens)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
