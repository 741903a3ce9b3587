"""Score texts with a small causal self-attention model and with smoothed word counts.

The attention model is trained in numpy on all training documents.  It starts from weights found on a
few of them; then every partition goes on from the same weights with its own documents, and the
results are averaged, in several rounds.  The classes of the subword ids and their chances inside a
class come from counts over all training documents.  To score, texts are
cut into overlapping windows that run through the model in batches; every token is scored once, in
the first window that holds it, with at least the overlap as context.

The word counts cover all training documents and grow with them.  The most frequent words, a bounded
number, are looked up while the texts are read; the others, each of them rare, are joined.

Texts are encoded once.  Their ids are kept in the shared work folder for training and scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import in_sample, staged
from marketlake.llm.packing import ChunkEncoder, encoder

END = 1  # the id that ends a text; one more than the largest id starts it
WINDOW, STRIDE, WIDTH = 32, 24, 16
CAUSAL = np.tril(np.ones((WINDOW, WINDOW), "float32"))
ONES = np.ones((WINDOW, 1), "float32")


def times(places: np.ndarray, matrix: np.ndarray, block: int = 128) -> np.ndarray:
    """Multiply the last axis by a narrow matrix.

    Blocks are so small that numpy starts no threads for them; these would only take time from other tasks.
    """
    rows = places.reshape(-1, places.shape[-1])
    whole = len(rows) // block * block
    result = np.empty((len(rows), matrix.shape[1]), "float32")
    np.matmul(rows[:whole].reshape(-1, block, rows.shape[1]), matrix, out=result[:whole].reshape(-1, block, matrix.shape[1]))
    np.matmul(rows[whole:], matrix, out=result[whole:])
    return result.reshape(*places.shape[:-1], -1)


def across(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The products of the columns of both sides, added up over all places of some windows."""
    return (left.transpose(0, 2, 1) @ right).sum(axis=0)


def turned(windows: np.ndarray) -> np.ndarray:
    """Windows with places and columns exchanged, laid out anew, which makes products with them faster."""
    return np.ascontiguousarray(windows.transpose(0, 2, 1))


@dataclass
class AttentionModel:
    """One attention layer over subword units that predicts the class of the next id.

    ``unit`` and ``group`` map an id to its input unit and its output class; ``within`` is the log
    probability of an id inside its class.
    """

    unit: np.ndarray
    group: np.ndarray
    within: np.ndarray
    weights: dict[str, np.ndarray]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Query times key and value times mix; places meet the weights only in these two products."""
        query, key, value = np.split(self.weights["look"], 3, axis=1)
        return query @ key.T, value @ self.weights["mix"]

    def read(self, units: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state at every place of some windows, and what the backward pass needs."""
        w, (match, carry) = self.weights, self.pairs()
        x = w["unit"].take(units, axis=0)
        x += w["place"]
        across_x, asked = turned(x), times(x, match)
        attention = asked @ across_x
        np.clip(attention, -60, 30, out=attention)  # no row may add up to 0
        np.exp(attention, out=attention)
        attention *= CAUSAL
        total = times(attention, ONES)
        context = attention @ x
        context /= total
        state = times(context, carry)
        state += x
        return np.tanh(state, out=state), (x, across_x, asked, attention, total, context)

    def score(self, texts: list[np.ndarray], at_once: int = 128) -> np.ndarray:
        """Log10 probability of each text, given as ids that end with the end id."""
        lengths = np.array(list(map(len, texts)))
        ends = np.cumsum(lengths)
        first, ids = ends - lengths, np.concatenate(texts)
        units, group, chance = np.empty(len(ids), int), self.group[ids], self.within[ids]
        units[1:] = self.unit[ids[:-1]]
        units[first] = self.unit[-1]
        windows = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
        number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        start, end = np.repeat(first, windows) + number * STRIDE, np.repeat(ends, windows)
        fresh = start + np.where(number > 0, WINDOW - STRIDE, 0)  # earlier places are context only
        chance += self.weights["bias"][group]
        often = np.exp(self.weights["bias"])[:, None]
        for k in range(0, len(start), at_once):
            part = slice(k, k + at_once)
            place = start[part, None] + np.arange(WINDOW)
            new = np.flatnonzero((place >= fresh[part, None]) & (place < end[part, None]))
            states, _ = self.read(units.take(place, mode="clip"))
            place = place.take(new)
            scores = times(states.reshape(-1, WIDTH).take(new, axis=0), self.weights["out"])
            found = scores.take(np.arange(len(place)) * scores.shape[1] + group.take(place))
            np.exp(scores, out=scores)
            chance[place] += found - np.log(times(scores, often)[:, 0])
        return np.add.reduceat(chance, first, dtype=float) / np.log(10)


def untrained(often: np.ndarray, units: int = 1024, groups: int = 64, own: int = 48) -> AttentionModel:
    """A model with random weights for ids that occur ``often[id]`` times.

    The ``own`` most frequent ids are classes of their own; the others share classes of about equal
    frequency.  Ids that never occur count as a hundredth, so that all probabilities are proper.
    """
    random = np.random.default_rng(7)
    size, often = len(often), often + 0.01
    order = np.argsort(-often, kind="stable")
    group, unit = np.empty(size, int), np.full(size + 1, units - 1)
    group[order[:own]] = np.arange(own)
    mass = np.cumsum(often[order[own:]]) / often[order[own:]].sum()
    group[order[own:]] = own + np.minimum((mass * (groups - own)).astype(int), groups - own - 1)
    free = units - 1 - (groups - own)
    unit[order[:free]] = np.arange(free)
    unit[order[free:]] = free + group[order[free:]] - own
    within = np.log(often / np.bincount(group, often, groups)[group]).astype("float32")

    normal = lambda *shape: random.normal(0, 0.25, shape).astype("float32")
    w = {"unit": normal(units, WIDTH), "place": normal(WINDOW, WIDTH) * 0.1, "out": normal(WIDTH, groups),
         "bias": np.log(np.bincount(group, often, groups) / often.sum() + 1e-9).astype("float32")}
    w["look"] = np.concatenate([normal(WIDTH, WIDTH) for _ in range(3)], axis=1)  # query, key and value
    w["mix"] = normal(WIDTH, WIDTH)
    return AttentionModel(unit, group, within, w)


def with_previous(texts: list[np.ndarray], start: int) -> np.ndarray:
    """The ids of some texts in a row and, below them, the id before each; ``start`` begins a text."""
    ids = np.concatenate(texts).astype(int)
    previous = np.concatenate([[start], ids[:-1]])
    previous[np.cumsum([0, *map(len, texts[:-1])])] = start
    return np.stack([ids, previous])


def all_windows(parts: Iterator[list[np.ndarray]], start: int, batch: int = 128) -> Iterator[np.ndarray]:
    """Mixed batches of windows that hold every id of some texts; the last window is filled up."""
    random, held = np.random.default_rng(7), np.empty((2, 0), int)
    for texts in parts:
        held = np.concatenate([held, with_previous(texts, start)], axis=1)
        whole = held.shape[1] // (batch * WINDOW) * batch
        windows = held[:, :whole * WINDOW].reshape(2, whole, WINDOW)[:, random.permutation(whole)]
        yield from (windows[:, at:at + batch] for at in range(0, whole, batch))
        held = held[:, whole * WINDOW:]
    if n := held.shape[1]:
        yield held[:, np.arange(-(-n // WINDOW) * WINDOW) % n].reshape(2, -1, WINDOW)


def learn(model: AttentionModel, batches: Iterable[np.ndarray], rate: float) -> int:
    """Improve a model's weights in place, one step for each batch of windows; returns their number."""
    w, seen = model.weights, 0
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step, (ids, previous) in enumerate(batches, 1):
        seen += len(ids)
        units = model.unit[previous]
        state, (x, across_x, asked, attention, total, context) = model.read(units)
        # Class weights and attention stay unscaled and without bias; the narrower arrays beside them take both.
        error, often = times(state, w["out"]), np.exp(w["bias"])
        np.exp(error, out=error)
        mass = times(error, often[:, None])
        group = model.group[ids.ravel()]
        error.ravel()[np.arange(ids.size) * error.shape[2] + group] -= mass.ravel() / often[group]
        scale = 1 / (mass * ids.size)
        inner = times(error, np.ascontiguousarray((w["out"] * often).T))
        inner *= 1 - state ** 2
        inner *= scale
        match, carry = model.pairs()
        to_context = times(inner, carry.T)
        to_context /= total
        to_scores = to_context @ across_x
        to_scores -= times(to_context * context, ONES[:WIDTH])
        to_scores *= attention
        to_asked = to_scores @ x
        to_x = times(to_asked, match.T)
        to_x += inner
        to_x += to_scores.transpose(0, 2, 1) @ asked
        to_x += attention.transpose(0, 2, 1) @ to_context
        to_match, to_carry = across(x, to_asked), across(context, inner)
        query, key, value = np.split(w["look"], 3, axis=1)
        places = units.ravel()
        columns = to_x.reshape(-1, WIDTH).T.astype(float, order="C")
        gradient = {"out": across(state * scale, error) * often, "bias": across(scale, error)[0] * often,
                    "mix": value.T @ to_carry, "place": to_x.sum(axis=0),
                    "look": np.concatenate([to_match @ key, to_match.T @ query, to_carry @ w["mix"].T], axis=1),
                    "unit": np.stack([np.bincount(places, g, len(w["unit"])) for g in columns], axis=1).astype("float32")}
        for name, g in gradient.items():
            mean[name] += 0.1 * (g - mean[name])
            spread[name] += 0.01 * (g ** 2 - spread[name])
            w[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-8)
    return seen


def start_on(model: AttentionModel, texts: list[np.ndarray], steps: int = 400, batch: int = 64) -> None:
    """Find first weights on random windows of a few texts."""
    random, pairs = np.random.default_rng(7), with_previous(texts, len(model.unit) - 1)
    if (n := pairs.shape[1]) > WINDOW:
        learn(model, (pairs[:, random.integers(0, n - WINDOW, batch)[:, None] + np.arange(WINDOW)] for _ in range(steps)), 0.01)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that few texts are Python strings at once."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def words_of(texts: pa.Array) -> pa.ListArray:
    """The words of each text with A-Z lower-cased; white space at either end leaves an empty word."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in a column ``text``: ``word, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 5000):
            found = words_of(part["text"]).flatten().value_counts()
            yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    found = texts.select("text").mapInArrow(count, "word string, n long").where("word <> ''")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def arrays_of(ids: pa.Array, size: int) -> list[np.ndarray]:
    """The subword ids of encoded texts, from a vocabulary of ``size`` ids."""
    return [np.frombuffer(x, np.min_scalar_type(size)) for x in ids.to_pylist()]


def encode_words(texts: pa.Array, known: dict[bytes, float], own: ChunkEncoder) -> list[pa.Array]:
    """Number of tokens, number and summed logs of ``known`` words, the other words, and ids of each text.

    Every distinct word is looked up once.  Ids are bytes of integers as small as the vocabulary allows.
    """
    rows, lists = len(texts), words_of(texts)
    words, of = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    words, of = words.filter(real).dictionary_encode(), of.filter(real).to_numpy()
    at, distinct = words.indices.to_numpy(), words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    logs = np.array(list(map(known.get, distinct)), float)[at]
    rare = np.isnan(logs)
    coded, = own.encode_chunks([distinct])
    sizes = np.fromiter(map(len, map(own.__getitem__, distinct)), int, len(distinct)) // 4
    first, length = (np.cumsum(sizes) - sizes)[at], sizes[at]
    before = np.cumsum(length) - length
    ids = np.frombuffer(coded, "<u4").astype(np.min_scalar_type(own.size))
    ids = ids[np.repeat(first - before, length) + np.arange(length.sum())]
    ends = np.cumsum(np.bincount(of, length, rows).astype(int) + 1)
    whole, inner = np.full(len(ids) + rows, END, ids.dtype), np.ones(len(ids) + rows, bool)
    inner[ends - 1] = False
    whole[inner] = ids
    starts = lambda ends, scale=1: pa.array(np.concatenate([[0], ends]) * scale, pa.int32())
    return [pa.array(np.bincount(of, minlength=rows) + 1), pa.array(np.bincount(of[~rare], minlength=rows)),
            pa.array(np.bincount(of[~rare], logs[~rare], rows).astype(float)),
            pa.ListArray.from_arrays(starts(np.cumsum(np.bincount(of[rare], minlength=rows))), words.dictionary.take(pa.array(at[rare]))),
            pa.Array.from_buffers(pa.binary(), rows, [None, starts(ends, whole.itemsize).buffers()[1], pa.py_buffer(whole)])]


def ids_of_words(batches: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    """How often each subword id occurs in distinct words that come ``n`` times each."""
    total = np.zeros(encoder(path).size)
    for batch in batches:
        ids = encoder(path).encode_chunks([[w.encode()] for w in batch["word"]])
        total += np.bincount(np.frombuffer(b"".join(ids), "<u4"), np.repeat(batch["n"], [len(x) // 4 for x in ids]), len(total))
        encoder(path).forget()  # no word comes twice, and the texts read later need the room
    yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})


def count_ids(coded: DataFrame, size: int) -> np.ndarray:
    """How often each subword id below ``size`` occurs in encoded texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "int64")
        for batch in in_parts(batches, 1000):
            total += np.bincount(np.concatenate(arrays_of(batch["ids"], size)), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    found = coded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(size)
    often[found["id"].to_numpy(int)] = found["n"]
    return often


def average(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the mean of some weights, each counted by its number of windows."""
    weights = np.average(np.stack([np.frombuffer(x, "float32") for x in rows["weights"]]), axis=0, weights=rows["n"])
    return pd.DataFrame({"part": rows["part"].iloc[:1], "n": [rows["n"].sum()], "weights": [weights.astype("float32").tobytes()]})


def train_on_all(model: AttentionModel, training: DataFrame, rounds: int = 3, parts: int = 64) -> AttentionModel:
    """Go on training with every document of ``doc_id, ids``, each in one of the rounds.

    Weights are averaged in up to ``parts`` tasks first, so that few rows reach the driver.
    """
    kind = "part int, n long, weights binary"
    for number in range(rounds):
        shared = training.sparkSession.sparkContext.broadcast(model)

        def go_on(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            start = shared.value
            own = AttentionModel(start.unit, start.group, start.within, {k: v.copy() for k, v in start.weights.items()})
            texts = (arrays_of(part["ids"], len(own.group)) for part in in_parts(batches))
            if n := learn(own, all_windows(texts, len(own.unit) - 1), 0.003):
                weights = np.concatenate([v.ravel() for v in own.weights.values()]).astype("float32").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array([TaskContext.get().partitionId() % parts], pa.int32()), pa.array([n], pa.int64()),
                    pa.array([weights], pa.binary())], ["part", "n", "weights"])

        mine = training.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(rounds)) == number).select("ids")
        found = mine.mapInArrow(go_on, kind).groupBy("part").applyInPandas(average, kind).toPandas()
        if len(found):
            flat, weights = np.frombuffer(average(found)["weights"].iloc[0], "float32"), model.weights
            cuts = np.cumsum([v.size for v in weights.values()])[:-1]
            model = AttentionModel(model.unit, model.group, model.within, {
                k: x.reshape(v.shape) for (k, v), x in zip(weights.items(), np.split(flat, cuts))})
    return model


def score_texts(docs: DataFrame, training: DataFrame | Column, path: str, id_column: str = "doc_id", text_column: str = "text",
                sample: int = 400, frequent: int = 200_000) -> DataFrame:
    """Score whole texts: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words of a text with A-Z lower-cased, and one end.  ``base_score`` sums the log10
    probabilities of the tokens under the counts in ``training``, with one added to each count and
    one unseen token allowed for; ``score`` is the attention model's log10 probability of the text.
    The model is trained on all of ``training``; about ``sample`` documents give its first weights.
    ``training`` is a table like ``docs``, or a condition on ``docs``, whose texts are then encoded only
    once.  Null and empty texts consist of their end.  Ids name documents: repeated rows of an id must
    have been removed.
    """
    spark, inside = docs.sparkSession, isinstance(training, Column)
    filled = lambda df, trains: df.select(F.col(id_column).alias("doc_id"), trains.alias("trains"),
                                         F.coalesce(text_column, F.lit("")).alias("text"))
    rows = filled(docs, training if inside else F.lit(False))
    learned = rows.where("trains") if inside else filled(training, F.lit(True))
    counts = staged(count_words(learned), "word-counts")
    ends = learned.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, below = words + ends, float(np.log10(words + ends + distinct + bool(ends) + 1))
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    logs = spark.sparkContext.broadcast(dict(zip(map(str.encode, top["word"]), np.log10(top["n"] + 1.0))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 1000):
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["trains"], *encode_words(part["text"], logs.value, encoder(path))],
                                             ["doc_id", "trains", "n_tokens", "n_frequent", "frequent_log", "rare", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = lambda df: staged(df.mapInArrow(read, f"""doc_id {kind}, trains boolean, n_tokens long, n_frequent long,
                                                        frequent_log double, rare array<string>, ids binary"""), "encoded")
    coded = encoded(rows)
    learned = coded.where("trains") if inside else encoded(learned)
    size = encoder(path).size
    model = untrained(count_ids(learned, size))
    picked = learned.where(in_sample("doc_id", sample / max(ends, 1))).select("doc_id", "ids").orderBy("doc_id").collect()
    if picked:
        start_on(model, arrays_of(pa.array([r["ids"] for r in picked], pa.binary()), size))
    shared = spark.sparkContext.broadcast(train_on_all(model, learned))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            scores = pa.array(shared.value.score(arrays_of(part["ids"], size)))
            yield pa.RecordBatch.from_arrays([*part.columns[:4], scores], [*part.schema.names[:4], "score"])

    scored = staged(coded.select("doc_id", "n_tokens", "n_frequent", "frequent_log", "ids").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_frequent long, frequent_log double, score double"), "scored")
    rare = coded.select("doc_id", F.explode("rare").alias("word")).join(counts, "word").groupBy("doc_id").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_log"))
    logs_of = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0)) + F.lit(float(np.log10(ends + 1)))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (logs_of - F.col("n_tokens") * below).alias("base_score"), "score")
