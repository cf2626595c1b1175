"""Quality of documents from the quality of their lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import Words, by_blocks

#: Labelled documents that a model is fitted on at most.
FITTED_DOCUMENTS = 2_000

_NEW_LINE = np.arange(256) == 10
_byte = lambda test: np.array([test(b) for b in range(256)])
_CLASSES = (_byte(lambda b: 65 <= b <= 90), _byte(lambda b: 97 <= b <= 122 or b >= 128), _byte(lambda b: 48 <= b <= 57),
            _byte(lambda b: b in b" \t"), _byte(lambda b: b in b".,;:'\"?-()"),
            _byte(lambda b: b < 127 and chr(b) in "!#$%&*+/<=>@[\\]^_`{|}~"))


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with text, its length, and where each text's lines begin.

    A line's own features are its length, the shares of capitals, other letters, digits, blanks,
    plain and other punctuation, its mean word length, the share of words that repeat the word
    before, and whether the text has the line twice. Those of the lines before and after follow.
    """
    lines, words = Words.of(texts, _NEW_LINE), Words.of(texts)
    size = lines.end - lines.start
    columns = [np.log1p(size)]
    for of_class in _CLASSES:
        so_far = np.concatenate([[0], np.cumsum(of_class[lines.data])])
        columns.append((so_far[lines.end] - so_far[lines.start]) / size)
    hashes = words.hashes()
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(hashes)])])
    low, high = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    n = np.maximum(high - low, 1)
    columns += [np.log1p(size / n), (again[high] - again[low]) / n]
    text = np.repeat(np.arange(len(texts)), np.diff(lines.first))
    _, which, count = np.unique(lines.hashes() + text.astype(np.uint64), return_inverse=True, return_counts=True)
    columns.append((count[which] > 1).astype(float) if len(which) else np.zeros(0))
    own = np.column_stack(columns)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size, lines.first


def _messages(scores: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """What the lines before and after say about each line, as log-odds of good over bad."""
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    start, end, n = first[:-1][order], first[1:][order] - 1, n[order]
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    passed_on = lambda odds: np.logaddexp(stay + odds, 0) - np.logaddexp(odds, stay)
    for i, m in enumerate(np.searchsorted(-n, -np.arange(1, n[0] if len(n) else 0), side="left").tolist()):
        at = start[:m] + i
        forward[at + 1] = passed_on(forward[at] + scores[at])
        at = end[:m] - i
        backward[at - 1] = passed_on(backward[at] + scores[at])
    return forward, backward


_chance = lambda odds: 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass
class QualityModel:
    """A chain of lines, each good or bad: weights of features, and of staying in one state."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    stay: float
    slope: float
    shift: float
    usual: float  #: share of good documents, for texts without lines

    def lines(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of each line to be good, its length, and where each text's lines begin."""
        features, size, first = line_features(texts)
        scores = (features - self.mean) / self.scale @ self.weights
        forward, backward = _messages(scores, first, self.stay)
        return _chance(forward + scores + backward), size, first

    def document(self, lines: np.ndarray) -> np.ndarray:
        """Chance of texts to be good, from the weighted mean of their lines."""
        return np.where(np.isnan(lines), self.usual, _chance(self.slope * _odds(lines) + self.shift))


def _weighted(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean over each text's lines, weighted by length; not a number without lines."""
    sums = [np.concatenate([[0], np.cumsum(v)]) for v in (good * size, size)]
    with np.errstate(invalid="ignore"):
        return np.divide(*(s[first[1:]] - s[first[:-1]] for s in sums))


def _odds(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    return np.log(chance / (1 - chance))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Maximise by steps that are scaled by the recent size of the gradient."""
    at, speed, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for i in range(1, steps + 1):
        g = gradient(at)
        speed, square = 0.9 * speed + 0.1 * g, 0.99 * square + 0.01 * g * g
        at += rate * (speed / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-9)
    return at


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", documents: int = FITTED_DOCUMENTS) -> QualityModel:
    """Fit a linear-chain conditional random field on at most ``documents`` labelled documents.

    Lines carry their document's label. Rows without text or label are not used; without any,
    the model gives every text 0.5. The labels to use are chosen first, so that few documents are read out.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64(id_col)).limit(documents)
    rows = (docs.where(F.length(text_col) > 0).select(F.col(id_col), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), id_col).limit(2 * documents).collect())
    if not rows:
        n = line_features(pa.array([""]))[0].shape[1]
        return QualityModel(np.zeros(n), np.zeros(n), np.ones(n), 0.0, 0.0, 0.0, 0.5)
    label = np.array([r.label for r in rows], float)
    features, size, first = line_features(pa.array([r.text for r in rows]))
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    x, y = (features - mean) / scale, np.repeat(label, np.diff(first))
    inner = np.ones(len(y), bool)
    inner[first[:-1][np.diff(first) > 0]] = False  # lines with one before them
    inner = np.flatnonzero(inner)

    def gradient(p: np.ndarray) -> np.ndarray:
        scores, stay = x @ p[:-1], p[-1]
        forward, backward = _messages(scores, first, stay)
        left, right = (forward + scores)[inner - 1], (scores + backward)[inner]
        same = _chance(stay + np.logaddexp(left + right, 0) - np.logaddexp(left, right))
        wrong = y - _chance(forward + scores + backward)
        return np.append(x.T @ wrong, (1 - same).sum()) / len(rows) - 0.01 * p

    fitted = _ascend(gradient, np.zeros(x.shape[1] + 1), steps=150, rate=0.05)
    model = QualityModel(fitted[:-1], mean, scale, fitted[-1], 1.0, 0.0, label.mean())
    raw = _weighted(*model.lines(pa.array([r.text for r in rows])))
    some = ~np.isnan(raw)
    odds = np.column_stack([_odds(raw[some]), np.ones(some.sum())])
    model.slope, model.shift = _ascend(
        lambda p: odds.T @ (label[some] - _chance(odds @ p)) / len(odds) - 0.001 * p, np.array([1.0, 0.0]), 400, 0.05)
    return model


def document_quality(model: QualityModel, text: Column) -> Column:
    """Quality of a text and of its lines.

    Each line is good or bad. Its own features and its neighbours' speak for one or the other,
    and lines next to each other tend to agree; passing both kinds of evidence forward and
    backward gives each line's chance to be good. Their mean, weighted by length, is turned into
    the chance that the document is labelled good.

    A struct: score (0 to 1), lines (chance of each line that is not empty, in order). A null
    text, or one of line breaks only, has no lines and the share of good labels as its score.
    """
    def score(column: pa.Array) -> pa.Array:
        good, _, first = found = model.lines(column)
        lines = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(good))
        return pa.StructArray.from_arrays([pa.array(model.document(_weighted(*found))), lines], ["score", "lines"])

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_blocks(texts, score, pa.struct([("score", pa.float64()), ("lines", pa.list_(pa.float64()))]))

    return F.arrow_udf(scores, "struct<score: double, lines: array<double>>")(text)
