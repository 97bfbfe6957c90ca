"""Byte-pair encoding by a deterministic automaton over tokens.

A token sequence is what the merges make of a word exactly if no merge would
join the end of one token with the start of the next. So the automaton has a
state for each token, the one read last, and an arc to every token that may
follow. It starts with all symbols following each other. Each merge ``x y -> xy``
in turn cuts the arc from ``x`` to ``y``; the new token takes over the arcs that
lead to ``x`` and those that leave ``y``. Encoding a word follows the arcs, and
decoding a path writes out the labels of its arcs.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words of at most this length are remembered within a task, and at most so many of them.
REMEMBERED_CHARS, REMEMBERED_WORDS = 40, 300_000
#: Tasks hand back the ids of so many texts at a time.
RETURNED_TEXTS = 250
#: A word's last symbol is this much above the same symbol elsewhere.
WORD_END = 0x10000


def _grown_order(parents: list[int]) -> tuple[list[int], list[int]]:
    """Number the tokens so that each follows all that grew out of it, which in turn are in order of their making.

    Returns each token's number and the lowest one of what grew out of it. ``parents`` come before their children; -1 is none.
    """
    sizes = [1] * len(parents)
    for child in range(len(parents) - 1, -1, -1):
        if parents[child] >= 0:
            sizes[parents[child]] += sizes[child]
    lowest, free, top = [], [], 0
    for parent, size in zip(parents, sizes):
        lowest.append(top if parent < 0 else free[parent])
        free.append(lowest[-1])
        if parent < 0:
            top += size
        else:
            free[parent] += size
    return [low + size - 1 for low, size in zip(lowest, sizes)], lowest


class Automaton:
    """The automaton of a merge list.

    ``symbols`` are single characters, and ``merges`` pairs of tokens in order
    of priority, each a symbol or the result of an earlier merge. No two merges
    may give the same token. Other lists raise a ValueError.
    """

    def __init__(self, symbols: list[str], merges: list[tuple[str, str]]) -> None:
        tokens = [*symbols, *(x + y for x, y in merges)]
        self.states = {token: state for state, token in enumerate(tokens)}
        self.longest = max(map(len, tokens), default=0)
        if len(self.states) < len(tokens):
            raise ValueError("two merges give the same token")
        parts = [(self.states.get(x, len(tokens)), self.states.get(y, len(tokens))) for x, y in merges]
        if any(max(pair) >= made for made, pair in enumerate(parts, len(symbols))):
            raise ValueError("a merge uses a token that isn't made before")

        # All that ends with x (or starts with y) when their merge comes is a run in these orders, so each merge cuts a rectangle of arcs.
        ending, free_ending = _grown_order([-1] * len(symbols) + [y for _, y in parts])
        self.starting, free_starting = _grown_order([-1] * len(symbols) + [x for x, _ in parts])
        cuts = np.zeros((len(parts), 4), np.int64)
        for i, (x, y) in enumerate(parts):
            free_ending[y] = ending[len(symbols) + i] + 1
            # In a run of equal tokens the first two join: x may follow xx, but xx may not follow x. So xx is out of the one run and still in the other.
            cuts[i] = free_ending[x], ending[x] + 1, free_starting[y], self.starting[y] + 1
            free_starting[x] = self.starting[len(symbols) + i] + 1
        # How far a token may reach that starts with these three symbols; saves most of the vain look-ups in path().
        self.reach: dict[str, int] = {}
        for token in tokens:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        self.width = len(tokens) + 1  # so that the ranges of two states never touch
        self._store(cuts, np.argsort(np.array(ending, np.int64)))
        for token in sorted(tokens, key=len):
            if len(token) > 1 and self.path(token, whole=False):
                del self.states[token]  # an earlier merge always parts it

    def _store(self, cuts: np.ndarray, by_ending: np.ndarray) -> None:
        """Keep the cut arcs of all states as the sorted bounds of disjoint ranges of numbers."""
        heights = cuts[:, 1] - cuts[:, 0]
        states = by_ending[np.repeat(cuts[:, 0] - np.cumsum(heights) + heights, heights) + np.arange(heights.sum())]
        low, high = (states * self.width + np.repeat(side, heights) for side in (cuts[:, 2], cuts[:, 3]))
        order = np.argsort(low)
        low, reach = low[order], np.maximum.accumulate(high[order])
        first = np.append(True, low[1:] > reach[:-1])[: len(low)]
        self.firsts = (2 * np.searchsorted(low[first], np.arange(len(by_ending) + 1) * self.width)).tolist()
        self.bounds = array("q", np.column_stack((low[first], reach[np.append(first[1:], True)[: len(low)]])).tobytes())

    def follows(self, state: int, token: int) -> bool:
        """Whether there is an arc from ``state`` to ``token``."""
        at = state * self.width + self.starting[token]
        return not bisect_right(self.bounds, at, self.firsts[state], self.firsts[state + 1]) & 1

    def path(self, word: str, whole: bool = True) -> list[int]:
        """The tokens of a word; without ``whole``, the path other than the word itself as one token.

        The longest token is tried first. Every beginning of the word has just
        one path, so a place from which none leads on is never tried again. A word
        without any path, such as one with a character that is no symbol, gives an empty list.
        """
        size, states, reach, follows = len(word), self.states, self.reach, self.follows
        found, begins, begin, dead = [], [], 0, set()
        end = min(size if whole else size - 1, reach.get(word[:3], 2))
        while begin < size:
            while end > begin:
                token = states.get(word[begin:end])
                if token is not None and end not in dead and (not found or follows(found[-1], token)):
                    found.append(token)
                    begins.append(begin)
                    begin, end = end, min(size, end + reach.get(word[end : end + 3], 2))
                    break
                end -= 1
            else:
                if not found:
                    return []
                dead.add(begin)
                found.pop()
                begin, end = begins.pop(), begin - 1
        return found


class _Known(dict):
    """What was worked out for a key before; starts afresh when it holds too many."""

    def __init__(self, work: Callable[[str], bytes]) -> None:
        self.work = work

    def __missing__(self, key: str) -> bytes:
        value = self.work(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[key] = value
        return value

    def __reduce__(self):
        return _Known, (self.work,)


class _WordCoder:
    """Encodes single words, as packed 32-bit ids. Remembered words refer to this alone, so that all memory is free once a task has ended."""

    def __init__(self, automaton: Automaton, ids: list[int], word_end: int) -> None:
        self.automaton, self.ids, self.word_end = automaton, ids, word_end
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, as the characters from 256 on.
        others = iter(range(256, 512))
        self.symbols = [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(others)) for b in range(256)]

    def encode_symbols(self, word: str) -> bytes:
        """The ids of one word, written in byte symbols."""
        return array("i", [self.ids[t] for t in self.automaton.path(word[:-1] + chr(ord(word[-1]) + self.word_end))]).tobytes()

    def encode_latin(self, word: str) -> bytes:
        """The ids of one word of Latin-1 characters."""
        return self.encode_symbols(word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode()]))


class WordEncoder:
    """Encodes and decodes texts by the rules of a tokenizer file.

    The file's normaliser and split pattern cut texts into words; the automaton
    encodes these. The file must drop white space between words, hold a merge
    list over all 256 byte symbols, with or without a word-end mark, and have no
    decoder, post-processor, dropout or unknown token; others raise a ValueError.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, tokenizer, steps = rules["model"], Tokenizer.from_file(path), (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        odd = [k for k in ("continuing_subword_prefix", "dropout", "unk_token", "byte_fallback", "ignore_merges") if model.get(k)]
        odd += [k for k in ("decoder", "post_processor") if rules.get(k)]
        if model["type"] != "BPE" or odd or [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed" or steps[1]["use_regex"]:
            raise ValueError(f"{path} isn't a merge list over words without white space")
        changes = (rules["normalizer"] or {}).get("normalizers", [])
        if any(c["type"] not in ("NFC", "Lowercase") and (c["type"], c.get("pattern"), c.get("content")) != ("Replace", {"Regex": r"\s+"}, " ") for c in changes):
            raise ValueError(f"{path} changes texts in an unknown way")
        self.lower = any(c["type"] == "Lowercase" for c in changes)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.cut = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")

        ids, merges = model["vocab"], [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        made = {x + y for x, y in merges}
        spelled = {label: label if len(label) == 1 else chr(ord(label[0]) + WORD_END) for label in ids if label not in made}
        symbols = list(spelled.values())
        for x, y in merges:
            spelled[x + y] = spelled[x] + spelled[y]
        word_end = WORD_END if model.get("end_of_word_suffix") else 0
        coder = _WordCoder(Automaton(symbols, [(spelled[x], spelled[y]) for x, y in merges]), [ids[label] for label in spelled], word_end)
        self.known_symbols, self.known_latin = _Known(coder.encode_symbols), _Known(coder.encode_latin)
        self.labels = [label for _, label in sorted((number, label) for label, number in (ids | self.special).items())]
        if sorted({*ids.values(), *self.special.values()}) != list(range(len(self.labels))):
            raise ValueError(f"{path} leaves out numbers")

    def _packed(self, text: str) -> Iterable[bytes]:
        """The packed ids of each word of a text without special tokens."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return [self.known_symbols[word] for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        # These characters are composed already and lower-cased one by one, so Python's own functions do here, in a fifth of the time.
        return map(self.known_latin.__getitem__, self.words.findall(text.lower() if self.lower else text))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a missing text is empty."""
        text, found = text or "", []
        for part in self.cut.split(text) if any(s in text for s in self.special) else [text]:
            found.append(array("i", [self.special[part]]).tobytes() if part in self.special else b"".join(self._packed(part)))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of all arcs, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def token_ids(text: Column | str, encoder: WordEncoder) -> Column:
    """``array<int>`` of the ids of each text; null, empty and blank texts give an empty array."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for first in range(0, len(texts), RETURNED_TEXTS):  # the ids take more room than the texts
                yield pd.Series([encoder.encode(t) for t in texts.iloc[first : first + RETURNED_TEXTS]], dtype=object)
        encoder.known_latin.clear()  # the worker may hold on to the encoder until its next task has loaded another
        encoder.known_symbols.clear()

    return encode(text)


def text_of_ids(ids: Column | str, encoder: WordEncoder) -> Column:
    """The labels of each ``array<int>``, joined by spaces; null and empty arrays give an empty text, unknown ids an error."""
    labels = F.split(F.lit(" ".join(encoder.labels)), " ")  # folded to a constant when the query is planned
    return F.coalesce(F.array_join(F.transform(ids, lambda i: labels[i]), " "), F.lit(""))
