"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton accepts exactly one token sequence for every word: the one that applying the merges in
order gives.  It starts as one state that loops on every byte.  Merges are then compiled in one at a
time.  The gadget of a merge (u, v) makes the new token uv, lets it lead on as v does at that moment,
and forbids v directly after u.  Two facts keep the table small:

* A state is the last token read.  Token uv inherits the exclusions that v had when uv was made, so it
  stores only its own and points to v.
* Forbidding v also forbids every later token that begins with v.  In the tree that hangs each token
  under its left part, younger children first, those tokens are one interval.

Encoding finds all tokens inside a word by table look-up, walks them from left to right and keeps, at
each byte, the one token that a transition leads to.  Decoding emits the label of each arc.
"""

from __future__ import annotations

import json

import numpy as np

from fincairn.llm.packed import prefix_sums, span_hashes

NEVER = np.iinfo(np.int64).max
_SHIFT = 32
#: Table entries that are no token: nothing begins so, or only longer tokens do.
ABSENT, PREFIX = -1, -2


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the letters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenAutomaton:
    """Compiled merges: ``labels`` (bytes of each token id), look-up tables and transitions."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = byte_letters()
        self.special = dict(special)
        self.labels = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in special}
        self.labels |= {i: token.encode() for token, i in special.items()}
        states = {token: n for n, token in enumerate(letters)}
        left, right = [-1] * len(states), [-1] * len(states)
        own: list[list[tuple[int, int]]] = [[] for _ in states]  # of each state: (forbidden token, since when)
        for u, v in merges:
            if u + v in states:
                raise ValueError(f"two merges make the token {u + v!r}")
            now = len(left)
            states[u + v] = now
            left.append(states[u])
            right.append(states[v])
            own.append([])
            own[states[u]].append((states[v], now))
        self.ids = np.array([vocabulary[token] for token in states], np.uint32)
        self.right = np.array(right)
        order, end = self._tree(left)
        self.order = order
        self._tables(left, own, order, end)
        # Tokens and their beginnings by the hash of their bytes, in an open-addressed table.
        texts = {bytes(letters[c] for c in token): n for token, n in states.items()}
        entries = {text[:size]: PREFIX for text in texts for size in range(1, len(text))} | texts
        lengths = np.array([len(t) for t in entries])
        ends = np.cumsum(lengths)
        hashes = span_hashes(prefix_sums(np.frombuffer(b"".join(entries), np.uint8)), ends - lengths, ends)
        self.arcs, self.open = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)
        self.mask = (1 << (8 * len(entries)).bit_length()) - 1
        self.slots = np.zeros(self.mask + 1, np.uint64)
        self.tokens = np.full(self.mask + 1, ABSENT, np.int32)
        for value, token in zip(hashes.tolist(), entries.values(), strict=True):
            slot = value & self.mask
            while self.tokens[slot] != ABSENT:
                slot = (slot + 1) & self.mask
            self.slots[slot], self.tokens[slot] = value, token

    @staticmethod
    def _tree(left: list[int]) -> tuple[np.ndarray, list[int]]:
        """Preorder rank of each token under its left part, youngest child first, and the end of each subtree."""
        children: list[list[int]] = [[] for _ in left]
        for token, parent in enumerate(left):
            if parent >= 0:
                children[parent].append(token)
        order, end = [0] * len(left), [0] * len(left)
        rank, stack = 0, [t for t, parent in enumerate(left) if parent < 0]
        while stack:
            token = stack.pop()
            if token < 0:
                end[~token] = rank
                continue
            order[token] = rank
            rank += 1
            stack.append(~token)
            stack += children[token]  # the youngest lies on top
        return np.array(order), end

    def _tables(self, left: list[int], own: list[list[tuple[int, int]]], order: np.ndarray, end: list[int]) -> None:
        """For each state, the time from which each range of next tokens has been forbidden."""
        children: dict[int, list[int]] = {}
        for token, parent in enumerate(left):
            if parent >= 0:
                children.setdefault(parent, []).append(token)
        keys, since = [], []
        for state, entries in enumerate(own):
            base = state << _SHIFT
            keys.append(base)
            since.append(NEVER)
            spans = []
            for token, made in entries:
                older = [c for c in children.get(token, ()) if c < made]
                stop = int(order[max(older)]) if older else end[token]
                spans.append((int(order[token]), stop, made))
            cuts = sorted({x for a, b, _ in spans for x in (a, b)})
            first = dict.fromkeys(cuts, NEVER)
            starts = np.array(cuts)
            for a, b, made in spans:
                for cut in cuts[np.searchsorted(starts, a) : np.searchsorted(starts, b)]:
                    first[cut] = min(first[cut], made)
            for cut in cuts:
                if cut:
                    keys.append(base + cut)
                    since.append(first[cut])
                else:
                    since[-1] = first[cut]
        self.keys, self.since = np.array(keys), np.array(since)

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        """Read a byte-level BPE model in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        return cls(content["model"]["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]})

    def allowed(self, last: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Whether the automaton has a transition from each state on each token.

        Transitions are written out on first use, into a table that newer ones may overwrite.
        """
        arcs = (last << _SHIFT) | following
        slot = ((arcs * 0x9E3779B1) >> 20) & (self.arcs.size - 1)
        good = self.open[slot]
        new = np.flatnonzero(self.arcs[slot] != arcs)
        if new.size:
            good[new] = self._transitions(last[new], following[new])
            self.arcs[slot[new]], self.open[slot[new]] = arcs[new], good[new]
        return good

    def _transitions(self, last: np.ndarray, following: np.ndarray) -> np.ndarray:
        target, state, born = self.order[following], last.copy(), np.full(last.size, NEVER)
        good, at = np.ones(last.size, bool), np.arange(last.size)
        while at.size:
            entry = np.searchsorted(self.keys, (state << _SHIFT) + target, "right") - 1
            good[at[self.since[entry] < born]] = False
            parent = self.right[state]
            more = (parent >= 0) & good[at]
            # The inherited exclusions are those that the right part had when the token was made.
            born = np.minimum(born, np.where(state >= 256, state, NEVER))[more]
            at, state, target = at[more], parent[more], target[more]
        return good

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes & np.uint64(self.mask)).astype(np.int64)
        token = self.tokens[slot]
        at = np.flatnonzero((token != ABSENT) & (self.slots[slot] != hashes))
        while at.size:
            slot[at] = (slot[at] + 1) & self.mask
            token[at] = self.tokens[slot[at]]
            at = at[(token[at] != ABSENT) & (self.slots[slot[at]] != hashes[at])]
        return token

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word, as little-endian unsigned 32-bit integers."""
        lengths = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        sums, stops = prefix_sums(data), np.cumsum(lengths)
        starts = stops - lengths
        left = np.repeat(stops, lengths) - np.arange(data.size)
        depth = np.arange(data.size) - np.repeat(starts, lengths)
        heads, ends, tokens = [], [], []
        places, size = np.arange(data.size), 1
        while places.size:
            token = self._find(span_hashes(sums, places, places + size))
            found = token >= 0
            heads.append(places[found])
            ends.append(places[found] + size - 1)
            tokens.append(token[found])
            places = places[(token != ABSENT) & (left[places] > size)]
            size += 1
        heads, ends, tokens = np.concatenate(heads), np.concatenate(ends), np.concatenate(tokens).astype(np.int64)
        small = depth[ends].astype(np.uint16 if lengths.max() < 1 << 16 else np.int64)
        by_depth = np.argsort(small, kind="stable")
        heads, ends, tokens = heads[by_depth], ends[by_depth], tokens[by_depth]
        edges = np.searchsorted(depth[ends], np.arange(int(lengths.max()) + 1))
        reached, came = np.full(data.size, -1), np.zeros(data.size, np.int64)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            head, token = heads[a:b], tokens[a:b]
            first = depth[head] == 0
            before = np.where(first, -1, reached[head - 1])
            good = first.copy()
            inner = np.flatnonzero(before >= 0)
            good[inner] = self.allowed(before[inner], token[inner])
            reached[ends[a:b][good]], came[ends[a:b][good]] = token[good], head[good]
        # Walk back from the last byte of every word at once.
        at, first, chosen = stops - 1, starts, np.zeros(data.size, bool)
        while at.size:
            chosen[at] = True
            before = came[at]
            more = before > first
            at, first = before[more] - 1, first[more]
        ids = self.ids[reached[chosen]].astype("<u4").tobytes()
        cuts = np.concatenate([[0], np.cumsum(chosen)[stops - 1]]) * 4
        return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
