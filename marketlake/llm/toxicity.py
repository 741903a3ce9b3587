"""Toxicity grades by cumulative-link ordinal regression over sparse text features.

One weight vector serves all grades; ordered thresholds turn a text's weighted sum into the chance
of reaching each grade.  The output is the expected grade, from 0 (harmless) upwards.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import in_sample

#: Runs of letters are the words looked at.
WORD = re.compile(r"[^\W\d_]+")


#: Features of a word besides itself: its first letters, as insults have many endings.
BEGINNINGS = range(3, 8)


def features(word: str) -> list[str]:
    """A word and its beginnings, the latter marked by a star."""
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


def distinct_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel(dict):
    """Weights of features, and the thresholds between neighbouring grades in rising order.

    A text's sum of weights over its distinct words is divided by the square root of their number.
    As a mapping the model gives the weight of a word with its beginnings; it remembers a bounded
    number of words.
    """

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray, cached_words: int = 400_000):
        super().__init__()
        self.weights, self.thresholds, self.cached_words = weights, thresholds, cached_words

    def __reduce__(self) -> tuple:
        return OrdinalModel, (self.weights, self.thresholds, self.cached_words)

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(f, 0.0) for f in features(word))
        if len(self) < self.cached_words:
            self[word] = weight
        return weight

    def reach(self, texts: list[str]) -> np.ndarray:
        """Chance of each text to reach grade 1, 2, ...: ``[text, grade - 1]``."""
        words = map(distinct_words, texts)
        sums = np.array([sum(map(self.__getitem__, w)) / max(1, len(w)) ** 0.5 for w in words])
        return sigmoid(sums[:, None] - self.thresholds[None, :])


def count_features(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All features of some texts, and how often each text has which of them.

    Text ``r`` has the features numbered ``which[ends[r]:ends[r + 1]]``, each as often as the same part
    of ``often`` says.  A text has thousands of them, so they are kept as plain numbers.  Last comes the
    square root of each text's number of distinct words.
    """
    numbers: dict[str, int] = {}
    which, often, ends, size = array("i"), array("i"), [0], []
    for text in texts:
        words = distinct_words(text)
        found = Counter(f for w in words for f in features(w))
        which.extend(numbers.setdefault(f, len(numbers)) for f in found)
        often.extend(found.values())
        ends.append(len(which))
        size.append(max(1, len(words)))
    return list(numbers), np.array(which), np.array(often), np.array(ends), np.array(size) ** 0.5


def fit(texts: list[str], toxic: np.ndarray, most_features: int = 300, least_texts: int = 6, telling: int = 50,
        rounds: int = 300, rate: float = 0.05, shrink: float = 1e-3) -> OrdinalModel:
    """Fit one weight per feature and two thresholds to yes/no labels.

    The features that differ most between toxic and harmless texts get a weight; ``shrink`` is the
    pull towards zero.  Toxic texts get grade 1 or 2, the latter if they hold more of the
    ``telling`` most contrasting features than the median toxic text.  If the labels are all alike
    or there are none, every text is harmless.
    """
    some, others = int(toxic.sum()), int(len(toxic) - toxic.sum())
    if not some or not others:
        return OrdinalModel({}, np.array([40.0, 80.0]))
    features_of, which, often, ends, size = count_features(texts)
    harmless, harmful, square, number = totals = np.zeros((4, len(features_of)))
    for start, end, label, root in zip(ends, ends[1:], toxic, size):
        at, share = which[start:end], often[start:end] / root
        totals[int(label), at] += share
        square[at] += share ** 2
        number[at] += 1
    enough = np.flatnonzero(number >= least_texts)
    contrast = dict(zip(enough.tolist(), ((harmful / some - harmless / others)[enough] / square[enough] ** 0.5).tolist()))
    chosen = sorted(contrast, key=lambda k: (-abs(contrast[k]), features_of[k]))[:most_features]
    names = [features_of[k] for k in chosen]
    scale = (number[chosen] / square[chosen]) ** 0.5
    place = np.full(len(features_of), -1)
    place[chosen] = np.arange(len(chosen))
    cells = np.flatnonzero(place[which] >= 0)
    row, column = np.searchsorted(ends, cells, side="right") - 1, place[which[cells]]
    value = often[cells] / size[row]
    strength = np.bincount(row, value * (column < telling) * np.array([contrast[k] > 0 for k in chosen], bool)[column], len(texts))
    grades = np.where(toxic > 0, 1 + (strength > np.median(strength[toxic > 0])), 0)
    value = value * scale[column]

    weight, cuts, at = np.zeros(len(names)), np.array([2.0, 3.0]), np.arange(len(grades))
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (weight, cuts)]
    for step in range(1, rounds + 1):
        # The chance of a grade is the difference of the chances to reach it and the next one.
        chance = sigmoid(np.bincount(row, weight[column] * value, len(grades))[:, None] - cuts)
        reach = np.hstack([np.ones((len(grades), 1)), chance, np.zeros((len(grades), 1))])
        slope, own = reach * (1 - reach), np.maximum(reach[at, grades] - reach[at, grades + 1], 1e-9)
        push = np.zeros_like(reach)
        push[at, grades] += slope[at, grades] / own
        push[at, grades + 1] -= slope[at, grades + 1] / own
        steps = (np.bincount(column, push.sum(axis=1)[row] * value, len(names)) / len(grades) - shrink * weight,
                 -push[:, 1:-1].mean(axis=0))
        for target, gradient, (mean, spread) in zip((weight, cuts), steps, state):
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient ** 2 - spread)
            target += rate * (mean / (1 - 0.9 ** step)) / ((spread / (1 - 0.99 ** step)) ** 0.5 + 1e-8)
        cuts.sort()
    return OrdinalModel({f: float(w * s) for f, w, s in zip(names, weight, scale)}, cuts)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 4000, id_column: str = "doc_id",
                    text_column: str = "text", label_column: str = "toxic") -> pd.DataFrame:
    """About ``rows`` labelled documents (all where there are fewer), picked by a hash of the id.

    This bound is what the fit reads; the labels are counted first.
    """
    known = labels.where(F.col(label_column).isNotNull()).select(id_column, F.col(label_column).alias("label"))
    share = rows / max(1, known.count())
    picked = lambda df: df.where(in_sample(id_column, share))
    texts = picked(docs).select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.join(picked(known), id_column).select("text", "label").orderBy("text", "label").toPandas()


def grade(docs: DataFrame, model: OrdinalModel, text_column: str = "text", name: str = "severity",
          chance_name: str = "toxic_chance") -> DataFrame:
    """Add the expected severity of each whole text and its chance of being toxic at all.

    Null and empty texts are judged as texts without words.  All columns are kept; columns that
    have the new names already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, chance double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            reach = shared.value.reach([t or "" for t in texts])
            yield pd.DataFrame({"severity": reach.sum(axis=1), "chance": reach[:, 0]})

    graded = docs.withColumn("__grade", predict(F.col(text_column)))
    return graded.withColumns({name: F.col("__grade.severity"), chance_name: F.col("__grade.chance")}).drop("__grade")
