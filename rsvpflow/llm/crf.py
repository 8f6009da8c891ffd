"""A small linear-chain conditional random field over the shapes of words.

Only words with a digit or an @ can carry a label, so a text falls into short
runs of such words, which are decoded by Viterbi in padded numpy batches.
"""

from __future__ import annotations

import re
import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOT = re.compile("[0-9@]")
SPACE = re.compile("[\x20\x09-\x0d]")
BLANKS = " \t\n\x0b\x0c\r"
Word = tuple[int, int]


def runs(text: str, gap: int = 2) -> list[list[Word]]:
    """Runs of neighbouring words that hold a digit or an @, as (start, end) places in ``text``."""
    out: list[list[Word]] = []
    at = 0
    while m := HOT.search(text, at):
        s = m.start()
        while s > at and text[s - 1] not in BLANKS:
            s -= 1
        e = x.start() if (x := SPACE.search(text, m.end())) else len(text)
        if out and s - (last := out[-1][-1][1]) <= gap and not text[last:s].strip(BLANKS):
            out[-1].append((s, e))
        else:
            out.append([(s, e)])
        at = e
    return out


def shape(word: str) -> str:
    """Digits as 9 and letters as a; other characters stay."""
    return re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", word))


def features(words: list[str]) -> list[list[str]]:
    """What each word of a run looks like, and what its neighbours look like."""
    full = [shape(w).strip("\"',;:!?<>[]").rstrip(".") for w in words]
    short = ["^", *(re.sub(r"(.)\1+", r"\1", x) for x in full), "$"]
    return [
        [
            f"full {full[i]}",
            f"short {short[i + 1]}",
            f"before {short[i]}",
            f"after {short[i + 2]}",
            f"pair {short[i]} {short[i + 1]}",
            f"pair {short[i + 1]} {short[i + 2]}",
            f"digits {sum(c.isdigit() for c in words[i])}",
            "any",
        ]
        for i in range(len(words))
    ]


def _sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Model:
    """Weights of the field; label 0 means no personal data."""

    def __init__(self, labels: list[str]):
        self.labels, self.names = ["", *labels], {}
        self.state = np.zeros((1, len(labels) + 1))
        self.move = np.zeros((len(labels) + 1,) * 2)

    def _ids(self, seqs: list[list[str]]) -> np.ndarray:
        """Feature numbers as sequences x places x features; 0 stands for unknown ones and padding."""
        found = [features(x) for x in seqs]
        ids = np.zeros((len(seqs), max(map(len, seqs)), len(found[0][0])), np.int32)
        for i, f in enumerate(found):
            ids[i, : len(f)] = [[self.names.get(x, 0) for x in row] for row in f]
        return ids

    def fit(self, seqs: list[list[str]], tags: list[list[str]], steps: int = 150, rate: float = 0.1, decay: float = 0.1) -> Model:
        """Maximise the likelihood of ``tags`` by AdaGrad from forward-backward sums."""
        self.names = {x: i + 1 for i, x in enumerate(dict.fromkeys(x for s in seqs for f in features(s) for x in f))}
        k = len(self.labels)
        self.state = np.zeros((len(self.names) + 1, k))
        ids, n = self._ids(seqs), np.array([len(x) for x in seqs])
        count, longest = ids.shape[:2]
        here = np.arange(longest) < n[:, None]
        gold = np.zeros((count, longest), int)
        for i, t in enumerate(tags):
            gold[i, : len(t)] = [self.labels.index(x) for x in t]
        seen = [np.full_like(self.state, 1e-8), np.full_like(self.move, 1e-8)]
        for _ in range(steps):
            score = self.state[ids].sum(2)
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                ahead[:, t] = np.where(here[:, t, None], _sum(ahead[:, t - 1, :, None] + self.move, 1) + score[:, t], ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                back[:, t] = np.where(here[:, t + 1, None], _sum(self.move + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2), 0.0)
            total = _sum(ahead[:, -1], 1)
            each = (np.eye(k)[gold] - np.exp(ahead + back - total[:, None, None])) * here[:, :, None]
            d_state, d_move = np.zeros_like(self.state), np.zeros_like(self.move)
            np.add.at(d_state, ids, each[:, :, None, :])
            for t in range(1, longest):
                on = here[:, t]
                both = ahead[on, t - 1, :, None] + self.move + (score[on, t] + back[on, t])[:, None, :]
                np.add.at(d_move, (gold[on, t - 1], gold[on, t]), 1.0)
                d_move -= np.exp(both - total[on, None, None]).sum(0)
            for w, d, s in zip((self.state, self.move), (d_state, d_move), seen):
                d = d - decay * w
                s += d * d
                w += rate * d / np.sqrt(s)
            self.state[0] = 0
        return self

    def decode(self, seqs: list[list[str]], cells: int = 50_000) -> list[list[str]]:
        """The best labels of each run, found for runs of like length together."""
        out: list[list[str]] = [[] for _ in seqs]
        order = sorted(range(len(seqs)), key=lambda i: len(seqs[i]))
        while order:
            size = max(1, cells // len(seqs[order[-1]]))
            part, order = order[-size:], order[:-size]
            part = part[::-1]
            score = self.state[self._ids([seqs[i] for i in part])].sum(2)
            n = np.array([len(seqs[i]) for i in part])
            best, came = score[:, 0].copy(), np.zeros(score.shape, np.int8)
            ends = np.zeros(score.shape[:2], np.int8)
            ends[:, 0] = best.argmax(1)
            for t in range(1, score.shape[1]):
                ways = best[:, :, None] + self.move
                came[:, t] = ways.argmax(1)
                best = ways.max(1) + score[:, t]
                ends[:, t] = best.argmax(1)
            for row, i in enumerate(part):
                at = ends[row, n[row] - 1]
                path = [at]
                for t in range(n[row] - 1, 0, -1):
                    path.append(at := came[row, t, at])
                out[i] = [self.labels[x] for x in reversed(path)]
        return out
