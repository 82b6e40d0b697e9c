"""Byte-level BPE inside tasks: split texts into words, encode each distinct word once.

Texts are split by the usual byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

The pattern only looks at character classes and their neighbours, so the
boundaries of a whole slice of texts are found with array operations. Words
repeat, so the merges run once per distinct word and the ids of all others are
copied.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import unicodedata

import numpy as np
import pandas as pd

from gridwind.llm.batches import once_per_worker, worker_state

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028,
               0x2029, 0x202F, 0x205F, 0x3000)

# Distinct words whose ids a worker remembers, about 40 bytes each; emptied when full.
REMEMBERED_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their merge ranks from a rank file (base64 and rank per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f) if a}


@once_per_worker
def _classes() -> np.ndarray:
    """Character class per code point.

    Libraries follow different Unicode versions, so code points that Python
    does not know yet are put to the tokenizer library itself.
    """
    import regex
    import tiktoken

    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    singles = {bytes([i]): i for i in range(256)}
    for kind, pattern, near in ((LETTER, r"\p{L}+", "a"), (NUMBER, r"\p{N}+", "1")):
        codes = np.concatenate([np.frombuffer(m[0].encode("utf-32-le"), np.uint32)
                                for m in regex.finditer(pattern, every)])
        # With these ranks a character joins the one before it only within a word.
        joins = tiktoken.Encoding("joins", pat_str=WORD_PATTERN, special_tokens={}, mergeable_ranks=(
            singles | {near.encode() + bytes([i]): 256 + i for i in range(256)}))
        new = np.array([unicodedata.category(chr(c)) == "Cn" for c in codes.tolist()])
        known = [joins.encode_ordinary(near + chr(c))[0] > 255 for c in codes[new].tolist()]
        table[codes[~new]] = kind
        table[codes[new][np.array(known, bool)]] = kind
    table[list(WHITE_SPACE)] = SPACE
    return table


@once_per_worker
def code_values() -> np.ndarray:
    """A mixed 64-bit value per code point."""
    x = np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


@once_per_worker
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse."""
    odd = 0xD6E8FEB86659FD93
    inverse = pow(odd, -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (odd, inverse))


def word_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Start of every word in joined texts; ``text_starts`` are where texts begin."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first = first[:n]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone; a plain space joins the word.
    space = kind == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:])
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    # Short English endings after an apostrophe that starts a word.
    quote = np.flatnonzero((codes == 39) & start)
    quote = quote[quote + 1 < n]
    quote = quote[~first[quote + 1]]
    if len(quote):
        one = codes[quote + 1]
        two = np.where((quote + 2 < n) & ~first[np.minimum(quote + 2, n - 1)],
                       codes[np.minimum(quote + 2, n - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                | (one == ord("l")) & (two == ord("l")))
        start[quote[short | long] + 1] = False
        after = np.concatenate([quote[short] + 2, quote[long] + 3])
        start[after[after < n]] = True
    return np.flatnonzero(start)


def word_keys(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, from prefix sums over the whole slice."""
    n = len(codes)
    power, inverse = _powers(max(16, int(n).bit_length()))
    value = code_values()[codes]
    value *= power[:n]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    ends = np.append(starts[1:], n)
    key = (total[ends] - total[starts]) * inverse[starts]
    return (key ^ (key >> np.uint64(32))) + (ends - starts).astype(np.uint64)


_NONE = np.int64(1 << 62)
# Longer words are merged one by one with a heap, so no word takes quadratic time.
_LONG = 200


class Merges:
    """Ranked merges: start from single bytes, always merge the lowest-ranked neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (_NONE, _NONE)], np.int64).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], _NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many belong to each word.

        All words take one merge per round; finished words leave.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        long = np.flatnonzero(sizes > _LONG)
        ids = [self._long(words[i]) for i in long.tolist()]
        parts = [np.array(x, np.int64) for x in ids]
        owners = [np.full(len(x), i) for x, i in zip(ids, long)]
        part = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        if len(long):
            short = np.repeat(sizes <= _LONG, sizes)
            part, word = part[short], word[short]
        rank = np.full(len(part), _NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(part[inner], part[inner + 1])
        while len(part):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(start, len(part)))
            low = np.minimum.reduceat(rank, start)
            keep = np.repeat(low != _NONE, size)
            parts.append(part[~keep])
            owners.append(word[~keep])
            # The first of the lowest-ranked pairs of each word.
            at = np.flatnonzero((rank == np.repeat(low, size)) & keep)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])[:len(at)]]
            part[at] = rank[at]
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            part, word, rank = part[keep], word[keep], rank[keep]
            rank[at] = _NONE
            for i in (at[at > 0] - 1, at[at + 1 < len(part)]):
                i = i[word[i] == word[i + 1]]
                rank[i] = self._rank(part[i], part[i + 1])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return (np.concatenate(parts)[order].astype("<u4"),
                np.bincount(owner, minlength=len(words)))

    def _long(self, word: bytes) -> list[int]:
        """The same merges for one long word: a heap of pairs over linked parts."""
        ranks, n = self.ranks, len(word)
        end = list(range(1, n + 1))  # end of the part that starts here; 0 once merged away
        before = list(range(-1, n))
        heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle], before[stop] = stop, 0, i
            for a, b in ((before[i], stop), (i, end[stop] if stop < n else 0)):
                if a >= 0 and b and (rank := ranks.get(word[a:b])) is not None:
                    heapq.heappush(heap, (rank, a, b))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i:end[i]]])
            i = end[i]
        return out


class WordEncoder:
    """Encodes texts, running the merges once per distinct word.

    Words seen before are found by their keys in sorted arrays.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)  # where a word's ids start in ``ids``
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, "<u4")

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys, -1 for a new word."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        i = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[i] == keys, i, -1)

    def _learn(self, joined: str, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        words = [joined[a:b].encode() for a, b in zip(starts.tolist(), ends.tolist())]
        ids, size = self.merges.encode(words)
        order = np.argsort(keys)
        to = np.searchsorted(self.keys, keys[order])
        self.at = np.insert(self.at, to, (len(self.ids) + np.cumsum(size) - size)[order])
        self.size = np.insert(self.size, to, size[order])
        self.keys = np.insert(self.keys, to, keys[order])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one more entry)."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_at = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=text_at[1:])
        starts = word_starts(codes, text_at[:-1])
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        word, keys = pd.factorize(word_keys(codes, starts))
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        new = np.flatnonzero(self._find(keys) < 0)
        if len(new):
            first = np.zeros(len(keys), np.int64)
            first[word[::-1]] = np.arange(len(word))[::-1]
            first = first[new]
            self._learn(joined, keys[new], starts[first],
                        np.append(starts[1:], len(codes))[first])
        place = self._find(keys)
        count = self.size[place][word].astype(np.int64)
        done = np.zeros(len(word) + 1, np.int64)
        np.cumsum(count, out=done[1:])
        from_ = np.repeat(self.at[place][word] - done[:-1], count)
        from_ += np.arange(done[-1])
        return self.ids[from_], done[np.searchsorted(starts, text_at)]


def worker_encoder(merges: Merges) -> WordEncoder:
    """The encoder for these merges that this worker process keeps between tasks."""
    state = worker_state()
    if merges.name not in state:
        state[merges.name] = WordEncoder(merges)
    return state[merges.name]
