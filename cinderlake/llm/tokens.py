"""Tokenizer files in executor processes: fast whole-text ids and exact prefix counts.

Both classes split a text at blanks and line feeds first. That is exact for
tokenizers whose tokens never hold white space, since no token then spans a
blank, and it lets the ids or counts of a repeated word be looked up. Caches are
emptied at ``capacity`` words, and counts of very long words are not kept, so
memory stays bounded.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from itertools import accumulate

import numpy as np
import regex

_PLAIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]*")  # letters and signs that lower-casing and NFC treat one by one


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


class _Vocabulary:
    """A tokenizer file whose tokens never hold white space and mark word ends."""

    END = "</w>"

    def __init__(self, path: str, capacity: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            self.spec = json.load(f)
        if self.spec["model"].get("end_of_word_suffix") != self.END:
            raise ValueError("the vocabulary must mark word ends with </w>")
        self.capacity = capacity
        self.pattern = regex.compile(next(
            step["pattern"]["Regex"] for step in self.spec["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"))

    def plain_pieces(self, word: str) -> list[str] | None:
        """Lower-case pre-tokens of a word of plain characters; None for other words."""
        return self.pattern.findall(word.lower()) if _PLAIN.fullmatch(word) and "<|" not in word else None


class TextEncoder(_Vocabulary):
    """Token ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, capacity: int = 600_000):
        super().__init__(path, capacity)
        vocab = self.spec["model"]["vocab"]
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[k for token, k in vocab.items() if token.endswith(self.END)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        spec = self.spec | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
        self.pieces_only = type(self.tokenizer).from_str(json.dumps(spec))

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > self.capacity:
            self.known = {"": b""}
        if len(self.pieces) > self.capacity:
            self.pieces = {}
        split = {w: self.plain_pieces(w) for w in words if w not in self.known}
        new = list({p for pieces in split.values() if pieces for p in pieces if p not in self.pieces})
        if new:  # each piece ends in the one token that marks a word's end
            ids = np.array(self.pieces_only.encode(" ".join(new), add_special_tokens=False).ids, "<u4")
            raw, ends = ids.tobytes(), [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
            self.pieces.update(zip(new, (raw[a:b] for a, b in zip(ends, ends[1:])), strict=True))
        other = [w for w, pieces in split.items() if pieces is None]
        for word, enc in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False)):
            self.known[word] = np.array(enc.ids, "<u4").tobytes()
        self.known.update((w, b"".join(map(self.pieces.__getitem__, pieces))) for w, pieces in split.items() if pieces is not None)

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        words = [_words(text) for text in texts]
        found = [list(map(self.known.get, own)) for own in words]
        if missing := {w for own, ids in zip(words, found) if None in ids for w, x in zip(own, ids) if x is None}:
            self._learn(missing)
            found = [[self.known[w] if x is None else x for w, x in zip(own, ids)] if None in ids else ids
                     for own, ids in zip(words, found)]
        return list(map(b"".join, found))


class PrefixCounter(_Vocabulary):
    """Exact token counts of text prefixes by dynamic programming over a merge table.

    The encoding of a prefix ends in exactly one token, and that token is the only
    one which (a) is a suffix of the prefix and (b) stays apart from the last
    token of the prefix before it. So the count at each position follows from
    the counts at earlier positions, and no prefix is ever encoded again.
    """

    KEPT = 200  # characters of the longest words and pre-tokens whose counts are kept

    def __init__(self, path: str, capacity: int = 600_000):
        super().__init__(path, capacity)
        spec = self.spec
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.any_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for k, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[left, right] = k
            self.parts[left + right] = (left, right)
        self.born = {left + right: k for (left, right), k in self.rank.items()}
        self.vocab = set(spec["model"]["vocab"])
        self.longest = max(map(len, self.vocab))
        self.apart = lru_cache(maxsize=capacity)(self._apart)
        self.known: dict[str, int] = {"": 0}
        self.pieces: dict[str, int] = {}
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {c: "".join(p for p, _ in spelled(chr(c))) for c in range(0xA1, 0x250)}

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay two: no merge across their border comes first."""
        never = len(self.rank)
        a, a_gone = left, never
        while True:
            b, b_gone = right, never
            while True:
                k = self.rank.get((a, b))
                if k is not None and k < a_gone and k <= b_gone:
                    return False
                if b not in self.parts:
                    break
                b_gone, b = self.born[b], self.parts[b][0]
            if a not in self.parts:
                return True
            a_gone, a = self.born[a], self.parts[a][1]

    def _last(self, piece: str, end: int, mark: str, counts: list[int], last: list[str]) -> tuple[int, str]:
        """Token count and last token of ``piece[:end]`` followed by the mark."""
        for start in range(max(0, end - self.longest), end):
            if counts[start] >= 0 and (token := piece[start:end] + mark) in self.vocab and (
                    not start or self.apart(last[start], token)):
                return counts[start] + 1, token
        return -1, ""

    def piece_counts(self, piece: str, every: bool = True, most: int | None = None) -> list[int]:
        """Counts of the prefixes of one pre-token, each taken as a whole word; or of the whole only.

        With ``most``, the list ends where all longer prefixes have more tokens: a
        token starts at most ``longest`` characters back, and no count there is lower.
        """
        counts, last, ended, low = [0], [""], [], 0
        for end in range(1, len(piece) + 1):
            if most is not None:
                low = end - 1 if counts[-1] < most else low
                if end - low > self.longest:
                    break
            if every or end == len(piece):
                ended.append(self._last(piece, end, self.END, counts, last)[0])
            if end == len(piece):
                break
            count, token = self._last(piece, end, "", counts, last)
            counts.append(count)
            last.append(token)
        return ended

    def _split(self, text: str) -> list[str]:
        """Pre-tokens of a text without special tokens, as the vocabulary spells their bytes."""
        pieces = self.plain_pieces(text)
        if pieces is not None:
            return pieces if text.isascii() else [p.translate(self.spelling) for p in pieces]
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _piece_count(self, piece: str) -> int:
        count = self.pieces.get(piece)
        if count is None:
            count = self.piece_counts(piece, every=False)[0]
            if len(piece) <= self.KEPT:
                self.pieces[piece] = count
        return count

    def word_count(self, word: str) -> int:
        count = self.known.get(word)
        if count is None:
            if len(self.known) > self.capacity:
                self.known = {"": 0}
            if len(self.pieces) > self.capacity:
                self.pieces = {}
            count, parts = 0, [word]
            if "<|" in word:
                parts = self.any_special.split(word)
            for part in parts:
                if part in self.special:
                    count += 1
                    continue
                count += sum(map(self._piece_count, self._split(part)))
            if len(word) <= self.KEPT:
                self.known[word] = count
        return count

    def counts(self, text: str) -> np.ndarray:
        """Token counts at the end of each blank-separated word; the last one is the text's."""
        words = _words(text)
        found = list(map(self.known.get, words))
        if None in found:
            found = [self.word_count(w) if n is None else n for w, n in zip(words, found)]
        return np.cumsum(found)

    def longest_prefix(self, text: str, limit: int, counts: np.ndarray | None = None) -> int:
        """Characters of the longest prefix, cut anywhere, that has at most ``limit`` tokens.

        The prefix ends in the first word that crosses the limit or before it. A
        special token counts as one only when whole; cut, it is ordinary text.
        """
        counts = self.counts(text) if counts is None else counts
        k = int(np.searchsorted(counts, limit, "right"))
        if k == len(counts):
            return len(text)
        words = _words(text)
        start = sum(map(len, words[:k])) + k
        spare = limit - (int(counts[k - 1]) if k else 0)
        word, at = words[k], 0
        for special in self.any_special.finditer(word):
            count = self.word_count(word[at:special.start()]) + 1
            if count > spare:
                return start + at + self._fitting(word[at:special.end() - 1], spare)
            spare, at = spare - count, special.end()
        return start + at + self._fitting(word[at:], spare)

    def _fitting(self, text: str, most: int) -> int:
        """Characters of the longest prefix with at most ``most`` tokens, of a text without special tokens.

        The counts of whole pre-tokens are added up to the one that crosses the
        limit, and ends inside it are read from its prefix counts. Only a cut that
        changes the pre-tokens themselves, inside a composed character or a
        contraction, is counted anew, from the pre-token it changes.
        """
        normalize, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        signs = regex.findall(r"\X", text)  # normalizing never joins two of these
        normal = {sign: normalize(sign) for sign in set(signs)}
        whole = "".join(map(normal.__getitem__, signs))
        pieces, used = split(whole), [0]
        for piece, _ in pieces:
            if len(piece) > self.KEPT:
                ended = self.piece_counts(piece, most=most - used[-1])
                used.append(used[-1] + ended[-1] if len(ended) == len(piece) else most + 1)
            else:
                used.append(used[-1] + self._piece_count(piece))
            if used[-1] > most:
                break
        else:
            return len(text)
        k = len(used) - 2
        piece, (start, stop) = pieces[k]
        starts = [a for _, (a, _) in pieces[:k + 1]]
        contraction = piece[0] == "'" and stop - start > 1
        ended = [] if contraction else self.piece_counts(piece, most=most - used[k])
        sizes = list(accumulate(len(c.encode()) for c in whole[start:stop]))
        reach = stop if contraction else start + bisect_right(sizes, len(ended))

        def recount(place: int, tail: str) -> int:
            """Tokens of the normalized text up to ``place`` with ``tail`` behind it."""
            first = max(bisect_left(starts, place) - 1, 0)
            first -= first > 0 and pieces[first - 1][0] == "'"
            return used[first] + sum(self._piece_count(p) for p, _ in split(whole[starts[first]:place] + tail))

        places = [0, *accumulate(len(normal[sign]) for sign in signs)]
        end = sum(map(len, signs[:bisect_right(places, reach)]))
        for j in range(min(bisect_right(places, reach), len(signs)) - 1, -1, -1):
            for cut in range(len(signs[j]), 0, -1):
                tail = normalize(signs[j][:cut])
                place = places[j] + len(tail)
                if not normal[signs[j]].startswith(tail):
                    count = recount(places[j], tail)
                elif place <= start:
                    count = used[k]
                elif place > reach:
                    count = most + 1
                else:
                    count = recount(place, "") if contraction else used[k] + ended[sizes[place - start - 1] - 1]
                if count <= most:
                    return end
                end -= 1
        return 0


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process: its tasks share the words it has learnt."""
    return TextEncoder(path)


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of this process: its tasks share the words it has learnt."""
    return PrefixCounter(path)
