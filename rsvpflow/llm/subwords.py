"""A text classifier of learned subword vectors.

Every word and every run of three or four characters of a text (with the
spaces around words) is hashed to a row of one table of learned vectors.  A
text is the average of its vectors, and a softmax layer turns the average
into probabilities.  A word that equals the one before it counts as one
common repeat mark, so that texts which stutter are alike whatever they say.

The vectors are learned by stochastic gradient descent over a bounded sample
of labelled texts, in one task.  As the output layer is linear, the learned
table folds to one number for each row before texts are scored: the whole
corpus is then scored with one table look-up for each word and run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.common import scratch_name

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of the table of vectors, and numbers in a vector.
ROWS, SIZE = 1 << 17, 12

#: Labelled texts to learn from, at most.
SAMPLE = 6000

#: Characters hashed together.
CHUNK = 1 << 20

_REPEAT = ROWS - 1


def _pieces(text: str) -> Iterator[str]:
    """``text`` in stretches of at most ``CHUNK`` characters, cut between words where there is a space to cut at."""
    at = 0
    while len(text) - at > CHUNK:
        cut = max(text.rfind(" ", at, at + CHUNK), text.rfind("\n", at, at + CHUNK))
        cut = cut if cut > at else at + CHUNK
        yield text[at:cut]
        at = cut
    yield text[at:]


def hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words and runs of ``texts``, and the number of the text each belongs to."""
    chars = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    chars[space] = 32
    rows, owners = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for n in (3, 4):
        if len(chars) < n:
            continue
        h = np.full(len(chars) - n + 1, n, np.uint32)
        inside = np.ones(len(h), bool)
        for k in range(n):
            h = (h ^ chars[k : k + len(h)]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
            if 0 < k < n - 1:
                inside &= ~space[k : k + len(h)]
        at = np.flatnonzero(inside)
        rows.append(h[at] % _REPEAT)
        owners.append(owner[np.minimum(at, len(owner) - 1)])
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(starts):
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        place = np.arange(len(chars), dtype=np.int64) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(chars)]))
        power = np.cumprod(np.full(int((ends - starts).max()) + 1, 0x100000001B3, np.uint64))
        mixed = np.where(space, 0, (chars.astype(np.uint64) + 7) * power[np.minimum(place, len(power) - 1)])
        words = np.add.reduceat(mixed, starts)
        words ^= words >> np.uint64(29)
        of = owner[starts - 1]
        row = (words % np.uint64(_REPEAT)).astype(np.uint32)
        row[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])] = _REPEAT
        rows.append(row)
        owners.append(of)
    return np.concatenate(rows), np.concatenate(owners)


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct table rows of ``text`` with their shares of all its words and runs."""
    counts = np.zeros(ROWS, np.int64)
    for piece in _pieces(text):
        counts += np.bincount(hashed([piece])[0], minlength=ROWS)
    rows = np.flatnonzero(counts)
    return rows, (counts[rows] / max(1, counts.sum())).astype(np.float32)


def learn(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 5, rate: float = 1.0, seed: int = 7
) -> np.ndarray:
    """Learn vectors and output layer; return each table row's pull towards label 1, then the constant.

    ``examples`` are texts as ``counted`` gives them.  Their order takes part
    in the result.  Without texts of both labels, every text gets the share of
    label 1 (one half without any text).
    """
    if not 0 < sum(labels) < len(labels):
        share = (sum(labels) + 1) / (len(labels) + 2)
        return np.r_[np.zeros(ROWS), np.log(share / (1 - share))].astype(np.float32)
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / SIZE, 1 / SIZE, (ROWS, SIZE)).astype(np.float32)
    out, const = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in draw.permutation(len(examples)):
            rows, part = examples[i]
            mine = vectors[rows]
            mean = part @ mine
            score = mean @ out + const
            p = np.exp(score - score.max())
            error = -p / p.sum()
            error[labels[i]] += 1
            pace = np.float32(rate * (1 - step / steps))
            vectors[rows] = mine + np.outer(part, pace * len(rows) ** 0.5 * (out @ error))
            out += pace * np.outer(mean, error)
            const += 0.1 * pace * error
            step += 1
    side = np.array([-1, 1], np.float32)
    return np.r_[vectors @ (out @ side), const @ side].astype(np.float32)


def scores(texts: list[str], model: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    total, n = np.zeros(len(texts)), np.zeros(len(texts))

    def add(batch: list[str], of: list[int]) -> None:
        rows, owner = hashed(batch)
        np.add.at(total, of, np.bincount(owner, model[rows], len(batch)))
        np.add.at(n, of, np.bincount(owner, minlength=len(batch)))

    batch, of, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in _pieces(text):
            if batch and size + len(piece) > CHUNK:
                add(batch, of)
                batch, of, size = [], [], 0
            batch.append(piece)
            of.append(i)
            size += len(piece)
    if batch:
        add(batch, of)
    return 1 / (1 + np.exp(-(total / np.maximum(n, 1) + model[-1])))


def train(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE, id_col: str = "doc_id", text: str = "text") -> np.ndarray:
    """Learn from the documents that ``labels`` marks 0 or 1 in column ``label``.

    At most ``most`` of them are used: those whose ids hash lowest, so equal
    tables give equal models.  Other labels and null ids are left out, a null
    text counts as empty, and repeated documents count as often as they occur.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
    picks = marked.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    picks = picks.orderBy(F.xxhash64(F.col("id").cast("string")), "id", "label").limit(most)
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(picks), "id")
    # One id may hold any number of documents, so the limit holds for them too.
    order = F.xxhash64(F.col("id").cast("string"), "text").alias("h")
    found = found.select(order, "text", "label").orderBy("h", "label").limit(most)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [(h, y, counted(t)) for b in batches for h, t, y in zip(b["h"], b["text"], b["label"])]
        seen.sort(key=lambda r: r[:2])
        yield pd.DataFrame({"model": [learn([r[2] for r in seen], [r[1] for r in seen]).tobytes()]})

    row = found.repartition(1).mapInPandas(fit, "model binary").first()
    return np.frombuffer(row.model, np.float32) if row else learn([], [])


def score(docs: DataFrame, model: np.ndarray, out: str = "score", text: str = "text") -> DataFrame:
    """Add column ``out`` (replacing one of that name): the probability that a text has label 1.

    A null text counts as empty; an empty text gets the model's constant.
    Equal texts have equal scores, repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def likely(col: pd.Series) -> pd.Series:
        return pd.Series(scores([t or "" for t in col], shared.value))

    work = scratch_name(docs, out)
    return docs.withColumn(work, likely(F.col(text))).withColumn(out, F.col(work)).drop(work)
