"""Language identification by unigrams of word pieces, summed over all segmentations.

Every language has its own probabilities over one fixed public vocabulary of word pieces.  The
probability of a word is the sum over all ways to cut it into pieces, which a forward pass finds
without listing them; a text is the product of its words.  The piece probabilities are fitted by
expectation-maximisation to the words of a bounded sample of labelled documents.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs of letters; a run of more than 32 is scored in parts of that length.
LETTERS = regex.compile(r"\p{L}{1,32}")
UNKNOWN = "und"
#: An odd multiplier that spreads letters over 64 bits, and the bits left of a code's first 20.
SPREAD, LIKELY_BITS = np.uint64(0x9E3779B97F4A7C15), np.uint64(44)


def read_pieces(path: str, longest: int = 8) -> list[str]:
    """The lower-case pieces of letters in a vocabulary file of base64 tokens, without repeats."""
    pieces = {}
    with open(path, "rb") as file:
        for line in file:
            try:
                piece = base64.b64decode(line.split()[0]).decode().strip().lower()
            except UnicodeDecodeError:
                continue
            if piece.isalpha() and len(piece) <= longest:
                pieces[piece] = None
    return list(pieces)


def substring_codes(words: list[str], longest: int) -> Iterator[np.ndarray]:
    """64-bit codes of the substrings of 1, 2, ... ``longest`` letters of words of one length: ``[word, start]``."""
    letters = np.array(words).view("uint32").reshape(len(words), -1).astype("uint64")
    codes = np.zeros_like(letters)
    for more in range(min(longest, letters.shape[1])):
        codes = (codes[:, :letters.shape[1] - more] + letters[:, more:]) * SPREAD
        yield codes


@dataclass
class PieceModel:
    """Piece probabilities per language: ``chance[piece, language]``.

    The last row stands for a letter that is no piece, the row before it for any other string
    that is no piece, which has no chance at all.
    """

    languages: list[str]
    pieces: dict[str, int]
    chance: np.ndarray

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces), default=1)
        codes = np.zeros(len(self.pieces), "uint64")
        for at, part in by_length(list(self.pieces)):
            *_, whole = substring_codes(part, len(part[0]))
            codes[at] = whole[:, 0]
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[codes >> LIKELY_BITS] = True

    def cuts(self, words: list[str]) -> np.ndarray:
        """For words of one length n, the piece number of each substring: ``[word, start, end - 1]``."""
        n, none = len(words[0]), len(self.pieces)
        ids = np.full((len(words), n, n), none, "int32")
        for more, codes in enumerate(substring_codes(words, self.longest)):
            if not more:
                ids[:, range(n), range(n)] = none + 1
            # Most substrings are no piece, which one bit tells for nearly all of them.
            word, start = np.nonzero(self.likely[codes >> LIKELY_BITS])
            wanted = codes[word, start]
            place = np.minimum(np.searchsorted(self.codes, wanted), none - 1)
            same = self.codes[place] == wanted
            ids[word[same], start[same], start[same] + more] = self.order[place[same]]
        return ids

    def forward(self, ids: np.ndarray) -> np.ndarray:
        """Chance of each beginning of the words: ``[word, letters, language]``."""
        count, n, _ = ids.shape
        reach = np.zeros((count, n + 1, self.chance.shape[1]))
        reach[:, 0] = 1
        for j in range(n):
            for i in range(max(0, j + 1 - self.longest), j + 1):
                reach[:, j + 1] += reach[:, i] * self.chance[ids[:, i, j]]
        return reach

    def log_chance(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.empty((len(words), len(self.languages)))
        for at, part in by_length(words):
            out[at] = np.log(self.forward(self.cuts(part))[:, -1])
        return out


def by_length(words: list[str], at_once: int = 5000) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The words in parts of one length, each with their places in the list."""
    lengths = np.fromiter(map(len, words), int, len(words))
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        for k in range(0, len(places), at_once):
            part = places[k:k + at_once]
            yield part, [words[i] for i in part]


def fit(counts: pd.DataFrame, pieces: list[str], rounds: int = 3, extra: float = 0.02) -> PieceModel:
    """Fit piece probabilities to word counts with columns ``lang, word, n``.

    ``extra`` is added to every expected count, so that each language can spell every word.
    """
    languages = sorted(counts["lang"].unique())
    table = counts.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=languages)
    words, seen = table.index.tolist(), table.to_numpy(float)
    numbered = {p: k for k, p in enumerate(pieces)}
    chance = np.full((len(pieces) + 2, len(languages)), 1 / (len(pieces) + 1))
    chance[-2] = 0
    model = PieceModel(languages, numbered, chance)
    for _ in range(rounds):
        expected = np.full(model.chance.shape, extra)
        for at, part in by_length(words):
            ids, weight = model.cuts(part), seen[at]
            count, n, _ = ids.shape
            reach = model.forward(ids)
            rest = np.zeros_like(reach)
            rest[:, n] = weight / reach[:, n]
            for i in range(n - 1, -1, -1):
                for j in range(i, min(n, i + model.longest)):
                    use = model.chance[ids[:, i, j]] * rest[:, j + 1]
                    rest[:, i] += use
                    use = use * reach[:, i]
                    for k in range(len(languages)):
                        expected[:, k] += np.bincount(ids[:, i, j], use[:, k], len(expected))
        expected[-2] = 0
        model.chance = expected / expected.sum(axis=0)
    return model


class WordScores(dict):
    """Row numbers of words in a table of their log probabilities; a bounded cache."""

    def __init__(self, model: PieceModel, limit: int = 400_000):
        super().__init__()
        self.model, self.limit = model, limit
        self.rows = np.empty((limit, len(model.languages)), "float32")

    def score(self, texts: list[str]) -> Iterator[np.ndarray | None]:
        """Summed log probabilities of each text per language; None without letters."""
        texts = [LETTERS.findall(t.lower()) for t in texts]
        words = set().union(*texts)
        new = list(filterfalse(self.__contains__, words))
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(words)
            if len(new) > len(self.rows):
                self.rows = np.empty((len(new), self.rows.shape[1]), "float32")
        if new:
            self.rows[len(self):len(self) + len(new)] = self.model.log_chance(new)
            self.update(zip(new, range(len(self), len(self) + len(new))))
        for text in texts:
            at = np.fromiter(map(self.__getitem__, text), "int64", len(text))
            yield self.rows[at].sum(axis=0, dtype=float) if len(at) else None


def word_counts(docs: DataFrame, lang_column: str = "lang", text_column: str = "text",
                id_column: str = "doc_id", per_language: int = 400) -> pd.DataFrame:
    """Word counts per language over a sample of labelled documents.

    The sample holds about ``per_language`` documents of each language, or all where there are
    fewer, picked by a hash of the id; this bounds what the driver receives.
    """
    labelled = docs.where(F.col(lang_column).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_column).count().collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "word": [], "n": []})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    picked = labelled.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share[F.col(lang_column)] * 1_000_000)
    words = picked.select(F.col(lang_column).alias("lang"), F.explode(
        F.regexp_extract_all(F.lower(text_column), F.lit(r"(\p{L}{1,32})"))).alias("word"))
    return words.groupBy("lang", "word").agg(F.count("*").alias("n")).toPandas()


def identify(docs: DataFrame, model: PieceModel, text_column: str = "text",
             lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """Add the most probable language of each whole text and its probability among all languages.

    Texts that are null, empty or without letters get ``und`` and a score of 0, as does every text
    when the model knows no language.  All columns are kept; columns that have the new names
    already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(shared.value)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 2000):
                for sums in known.score([t or "" for t in texts.iloc[at:at + 2000]]):
                    if sums is None or not len(sums):
                        rows.append((UNKNOWN, 0.0))
                    else:
                        best = int(np.argmax(sums))
                        rows.append((known.model.languages[best], float(1 / np.exp(sums - sums[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    named = docs.withColumn("__guess", predict(F.col(text_column)))
    return named.withColumns({lang_name: F.col("__guess.lang"), score_name: F.col("__guess.score")}).drop("__guess")
