"""Personal data: fixed patterns, plus a linear-chain conditional random field over word shapes.

Patterns mark emails, IP addresses, card and phone numbers. The random field
learns from a small labelled table how such data looks in its surroundings and
adds what the patterns miss, such as phone numbers without a country code. Only
words with a digit or an at sign can be personal data of these kinds; all others
are fixed as outside, which splits a text into short runs of such words. Each run
is decoded on its own with no loss, because the words around it are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.spans import SPANS, ordered
from tessella.session import fresh_folder

KINDS = ("email", "ip", "card", "phone")
TAGS = ("outside", *KINDS)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_NUMBER = r"(?<![0-9])[0-9]+(?:[\x20-][0-9]+)*"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_WORD = r"[^\x20\x09-\x0D]+"
_RUN = "start:int,words:array<string>,offsets:array<int>,tags:array<int>,before:string,after:string,free:array<boolean>"
#: Runs that the patterns pass over, though they have digits enough for a phone number, are no examples of other words.
_UNSURE = "forall(tags, t -> t = 0) and exists(free, f -> f) and length(regexp_replace(array_join(words, ''), '[^0-9]', '')) >= 7"
_SCANNED = f"doc long, base {SPANS}, runs array<struct<{_RUN}>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        if domain := re.compile(_DOMAIN).match(text, at + 1):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_patterns(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """``(kind, start, end)`` of all personal data that patterns find, and the matches that a check turned down."""
    found = [("email", *span) for span in _emails(text)]
    failed = []
    for m in re.finditer(_IP, text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            found.append(("ip", *m.span()))
        else:
            failed.append(m.span())
    for m in re.finditer(_NUMBER, text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
        elif len(digits) >= 14:
            failed.append(m.span())
    for m in re.finditer(_PHONE, text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
        else:
            failed.append(m.span())
    return found, failed


def _runs(text: str, found: list[tuple[str, int, int]], failed: list[tuple[int, int]]) -> Iterator[dict]:
    """Runs of words with a digit or an at sign, tagged by the patterns; ``free`` words touch no pattern's match."""
    tag, taken = np.zeros(len(text), np.int8), np.zeros(len(text), bool)
    for start, end in failed:
        taken[start:end] = True
    for kind, start, end in found:
        tag[start:end] = TAGS.index(kind)
        taken[start:end] = True
    run, before = None, ""
    for m in re.finditer(_WORD, text):
        if re.search("[0-9@]", m[0]):
            run = run or {"start": m.start(), "words": [], "offsets": [], "tags": [], "free": [], "before": before}
            run["words"].append(m[0])
            run["offsets"].append(m.start())
            run["tags"].append(int(tag[m.start() : m.end()].max()))
            run["free"].append(not taken[m.start() : m.end()].any())
        elif run:
            yield run | {"after": m[0]}
            run = None
        before = m[0]
    if run:
        yield run | {"after": ""}


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        base, runs = [], []
        for text in batch["text"]:
            known = re.search("[0-9@]", text or "")
            found, failed = find_patterns(text) if known else ([], [])
            base.append(ordered(found, KINDS))
            runs.append(list(_runs(text, found, failed)) if known else [])
        yield pd.DataFrame({"doc": batch["doc"], "base": base, "runs": runs})


def shape(word: str) -> str:
    """Letters as ``a``, digits as ``9`` with a length class, other characters as they are."""
    word = re.sub("[^\\W\\d_]+", "a", word[:200])
    return re.sub("[0-9]+", lambda m: f"9<{next(n for n in (1, 2, 3, 4, 9, 13, 19, 200) if len(m[0]) <= n)}>", word)


class ShapeTagger:
    """A linear-chain conditional random field whose features are the shapes of a word and its neighbours."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray, index: dict[str, int]) -> None:
        self.weights, self.moves, self.index = weights, moves, index

    @staticmethod
    def features(words: list[str], before: str, after: str) -> list[list[str]]:
        shapes = [shape(w) for w in (before, *words, after)]
        return [[f"own {b}", f"start {b[:3]}", f"before {a}", f"after {c}"] for a, b, c in zip(shapes, shapes[1:], shapes[2:])]

    def encode(self, runs: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers ``[run, word, feature]`` (unknown ones point at a row of zeros), and run lengths."""
        sizes = np.array([len(r["words"]) for r in runs], np.int64)
        out = np.full((len(runs), int(sizes.max(initial=1)), 4), len(self.index), np.int64)
        for i, r in enumerate(runs):
            out[i, : sizes[i]] = [[self.index.get(f, len(self.index)) for f in x] for x in self.features(r["words"], r["before"], r["after"])]
        return out, sizes

    @classmethod
    def train(cls, runs: list[dict], steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> ShapeTagger:
        """Fit by gradient ascent (Adam) on the log-likelihood of the ``tags`` of labelled runs."""
        names = sorted({f for r in runs for x in cls.features(r["words"], r["before"], r["after"]) for f in x})
        k = len(TAGS)
        model = cls(np.zeros((len(names) + 1, k)), np.zeros((k, k)), {f: i for i, f in enumerate(names)})
        if not runs:
            return model
        x, sizes = model.encode(runs)
        n, length = x.shape[:2]
        inside = np.arange(length) < sizes[:, None]
        gold = np.zeros((n, length + 2), np.int64)
        for i, r in enumerate(runs):
            gold[i, 1 : sizes[i] + 1] = r["tags"]
        # A run stands between outside words; padding is held outside too.
        goal_moves = np.zeros((k, k))
        steps_in = np.arange(length + 1) <= sizes[:, None]
        np.add.at(goal_moves, (gold[:, :-1][steps_in], gold[:, 1:][steps_in]), 1)
        params, m, v = [model.weights, model.moves], [0.0, 0.0], [0.0, 0.0]
        for t in range(1, steps + 1):
            score = np.full((n, length + 2, k), -1e4)
            score[:, 1:-1][inside] = model.weights[x[inside]].sum(axis=1)
            score[:, 0, 0] = score[:, -1, 0] = 0
            score[:, 1:-1, 0][~inside] = 0
            ahead, back = score.copy(), np.zeros_like(score)
            move = np.where(steps_in[:, :, None, None], model.moves, 0.0)
            for j in range(1, length + 2):
                ahead[:, j] += np.logaddexp.reduce(ahead[:, j - 1, :, None] + move[:, j - 1], axis=1)
            for j in range(length, -1, -1):
                back[:, j] = np.logaddexp.reduce(move[:, j] + (score[:, j + 1] + back[:, j + 1])[:, None, :], axis=2)
            total = ahead[:, -1, 0][:, None, None]
            chance = np.exp(ahead + back - total)
            pairs = np.exp(ahead[:, :-1, :, None] + move + (score + back)[:, 1:, None, :] - total[..., None])
            miss = -chance[:, 1:-1][inside]
            miss[np.arange(len(miss)), gold[:, 1:-1][inside]] += 1
            slope = np.zeros_like(model.weights)
            np.add.at(slope, x[inside].ravel(), np.repeat(miss, x.shape[2], axis=0))
            slope[-1] = 0
            for i, g in enumerate((slope / n, (goal_moves - pairs[steps_in].sum(axis=0)) / n)):
                g -= decay * params[i]
                m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
                params[i] += rate * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
        return model

    def decode(self, runs: list[dict]) -> list[np.ndarray]:
        """The best tags of every run (Viterbi), all runs of a batch at once."""
        if not runs:
            return []
        x, sizes = self.encode(runs)
        score = self.weights[x].sum(axis=2)
        score[x[:, :, 0] == len(self.index), 1:] -= 20  # a shape never seen in training stays outside
        best, came = score[:, 0] + self.moves[0], np.zeros(score.shape, np.int8)
        for j in range(1, score.shape[1]):
            step = best[:, :, None] + self.moves
            came[:, j] = step.argmax(axis=1)
            best = np.where((j < sizes)[:, None], step.max(axis=1) + score[:, j], best)
        tag = (best + self.moves[:, 0]).argmax(axis=1)
        out = np.zeros(score.shape[:2], np.int8)
        for j in range(score.shape[1] - 1, -1, -1):
            out[:, j] = tag
            tag = np.where(j < sizes, came[np.arange(len(runs)), j, tag] if j else tag, tag)
        return [tags[:size] for tags, size in zip(out, sizes)]


def _added(run: dict, tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans of equal tags over words that touch no pattern's match, without punctuation around them."""
    first = 0
    for i in range(1, len(tags) + 1):
        if i < len(tags) and tags[i] == tags[first] and run["free"][i] == run["free"][first]:
            continue
        if tags[first] and run["free"][first]:
            start, last = run["offsets"][first], run["words"][i - 1]
            start += len(run["words"][first]) - len(run["words"][first].lstrip(".,;:!?\"'*#$%&<>|"))
            yield TAGS[tags[first]], int(start), int(run["offsets"][i - 1] + len(last.rstrip(".,;:!?\"'*#$%&<>|")))
        first = i


def _decode(model: ShapeTagger):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[(x["kind"], x["start"], x["end"]) for x in base] for base in batch["base"]]
            todo = sorted(((len(r["words"]), i, j, r) for i, runs in enumerate(batch["runs"]) for j, r in enumerate(runs)), key=lambda x: x[:3])
            while todo:  # runs of like length together, so that padding stays small
                part = todo[-max(1, 200_000 // todo[-1][0]) :]
                del todo[-len(part) :]
                for (_, i, _, r), tags in zip(part, model.decode([x[3] for x in part])):
                    spans[i] += _added(r, tags)
            yield pd.DataFrame({"doc": batch["doc"], "base": batch["base"], "spans": [ordered(s, KINDS) for s in spans]})

    return run


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", labelled: DataFrame | None = None, training_runs: int = 2000) -> DataFrame:
    """``[<id_col>, base, spans]`` per row: what the patterns find, and that plus what the random field adds.

    ``labelled`` has runs of words as :func:`_runs` gives them, with their tags. Without it, runs of ``docs``
    itself labelled by the patterns serve. At most ``training_runs`` of them, chosen by hash, train
    the model on the driver; every document is decoded. The field never marks a match that a pattern's
    own check turned down. Null and empty texts have no spans; rows that repeat are repeated; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "personal-data")
    docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInPandas(_scan, _SCANNED).write.parquet(folder)
    scanned = spark.read.parquet(folder)
    if labelled is None:
        labelled = scanned.select(F.explode("runs").alias("run")).select("run.*").where("size(words) <= 50").where(f"not ({_UNSURE})")
    sample = labelled.orderBy(F.xxhash64("words", "before", "after")).limit(training_runs).toPandas()
    model = ShapeTagger.train(sample.to_dict("records"))
    return scanned.mapInPandas(_decode(model), f"doc long, base {SPANS}, spans {SPANS}").withColumnRenamed("doc", id_col)
