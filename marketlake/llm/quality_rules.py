"""Filter documents by quality with weak supervision.

Simple rules look at counts of each text and vote good (1), bad (-1) or abstain (0).  No rule is
trusted outright: expectation-maximisation over the vote patterns estimates how each rule votes on
good and on bad documents, and a document is kept when the resulting probability of good quality is
high enough.  A rule whose votes are the same on both kinds thus weighs nothing, and one that is rarely
wrong can outweigh several others.  Features, votes and estimates are all column expressions; the
estimation runs over the table of distinct vote patterns, which is bounded by 3 to the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlake.llm.common import split_words, staged

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains."""

    name: str
    bad: str
    good: str


#: The standard rules, as SQL conditions over the columns of :func:`text_counts`.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    Rule("repeats", "n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    Rule("line_copies", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals <= 0.15 * word_chars"),
    Rule("letters", "n_letterless > 0.2 * n_words", "n_letterless <= 0.05 * n_words"),
    Rule("sentences", "50 * n_sentences < n_words", "n_words between 4 * n_sentences and 30 * n_sentences"),
    Rule("word_length", "word_chars > 10 * n_words or word_chars < 3 * n_words", "word_chars between 4 * n_words and 7 * n_words"),
)
#: How often a rule is taken to vote bad, abstain and vote good, on good and on bad documents, before any is seen.
GOOD_START, BAD_START = (0.1, 0.2, 0.7), (0.5, 0.2, 0.3)


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of each whole text; a null text has no words.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters of
    ``#*$%&|<>``); ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal to an
    earlier one); ``n_repeat_words`` (words inside a run of three words that the text holds twice
    or more); ``n_capitals`` (A-Z); ``n_letterless`` (words without a letter); ``n_sentences`` (words
    that end in a full stop, exclamation or question mark).
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    worded = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), split_words(text).alias("words"))
    # A run of three words is known by its 64-bit hash; the last two places start no run.
    runs = worded.withColumn("runs", F.expr("""
        case when size(words) > 3 then slice(
            transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, size(words) - 2)
        end"""))
    # Only texts with a repeated run sort their runs, so that equal ones become neighbours.
    ordered = runs.withColumn("runs", F.expr("""
        case when size(array_distinct(runs)) < size(runs)
             then sort_array(transform(runs, (r, i) -> struct(r as run, i as place))) end"""))
    starts = ordered.withColumn("starts", F.expr("""
        sort_array(filter(transform(runs, (r, k) ->
            if(r.run <=> get(runs, k - 1).run or r.run <=> get(runs, k + 1).run, r.place, null)), p -> p is not null))"""))
    lines = "filter(split(text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"
    return starts.withColumn("lines", F.expr(lines)).select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr("""coalesce(aggregate(zip_with(starts, slice(starts, 2, greatest(size(starts), 1)),
            (s, n) -> least(3, coalesce(n - s, 3))), 0L, (a, x) -> a + x), 0L)""").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")).cast("bigint").alias("n_letterless"),
        F.regexp_count("text", F.lit(r"[.!?][\"')]*+(?!\S)")).cast("bigint").alias("n_sentences"))


def vote_shares(votes: DataFrame, rules: tuple[Rule, ...], rounds: int = 50, trust: float = 0.01) -> Row:
    """How each rule votes on good and on bad documents, by expectation-maximisation.

    ``votes`` has one column per rule.  Rules are taken as independent given the quality.  The result has
    ``prior``, the share of good documents (0.05 to 0.99), and ``good`` and ``bad``, which hold for each
    rule the shares of bad votes, abstentions and good votes.  The starting shares count as much as a
    ``trust`` part of all documents, so that "bad" keeps its meaning where hardly any document is.  Without
    documents the starting values are returned.
    """
    names = [r.name for r in rules]
    patterns = votes.groupBy(*names).agg(F.count("*").alias("n")).agg(
        F.collect_list(F.struct(F.array(*[F.col(n) + 1 for n in names]).alias("v"), F.col("n").cast("double").alias("n"))).alias("patterns"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("total"))
    every_rule = f"sequence(0, {len(names) - 1})"
    odds = f"aggregate({every_rule}, ln(m.prior / (1 - m.prior)), (s, k) -> s + ln(m.good[k][p.v[k]] / m.bad[k][p.v[k]]))"

    def array(values: tuple[float, ...]) -> str:
        return f"array({', '.join(f'{v}D' for v in values)})"

    def shares(kind: str, start: tuple[float, ...]) -> str:
        return f"""transform({every_rule}, k -> transform({array(start)}, (first, v) ->
            (aggregate(e, {trust}D * total * first, (s, p) -> s + if(p.v[k] = v, p.{kind}, 0D)))
            / (aggregate(e, {trust}D * total, (s, p) -> s + p.{kind}))))"""

    # Each document pattern is shared out between good and bad, and the shares are counted anew.
    step = f"""
        transform(array(transform(transform(patterns, p -> struct(p.v as v, p.n as n, 1 / (1 + exp(-({odds}))) as g)),
                                  p -> struct(p.v as v, p.n * p.g as good, p.n * (1 - p.g) as bad))), e ->
          named_struct('prior', least(0.99D, greatest(0.05D, aggregate(e, 0D, (s, p) -> s + p.good) / total)),
                       'good', {shares("good", GOOD_START)}, 'bad', {shares("bad", BAD_START)}))[0]"""
    start = f"""named_struct('prior', 0.8D, 'good', array_repeat({array(GOOD_START)}, {len(names)}),
                             'bad', array_repeat({array(BAD_START)}, {len(names)}))"""
    return patterns.select(F.expr(f"""
        case when total = 0 then {start}
             else aggregate(sequence(1, {rounds}), {start}, (m, i) -> {step}) end""").alias("m")).first()["m"]


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES, keep_from: float = 0.5,
                  least_words: int = 50, most_repeats: int = 50) -> DataFrame:
    """Counts, quality probability and verdict per document, whole texts read once.

    ``base_failed`` marks texts with fewer than ``least_words`` words or with more than
    ``most_repeats`` per cent of them in repeated runs; these are never kept.  Of the others, those
    with ``quality`` (posterior probability of being good) from ``keep_from`` on are kept; the rules'
    habits are estimated on these others alone, whose faults the base rules don't see.  Repeated rows
    are judged each for itself, and columns other than id and text are ignored.
    """
    counts = text_counts(docs, id_column, text_column)
    vote = [F.expr(f"case when n_words = 0 then 0 when {r.bad} then -1 when {r.good} then 1 else 0 end").alias(r.name)
            for r in rules]
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    voted = staged(counts.select("*", failed.alias("base_failed"), *vote), "quality-votes")
    model = vote_shares(voted.where("NOT base_failed"), rules)
    odds = F.lit(log(model["prior"] / (1 - model["prior"])))
    for rule, good, bad in zip(rules, model["good"], model["bad"]):
        weights = F.array(*[F.lit(log(g / b)) for g, b in zip(good, bad)])
        odds += F.get(weights, F.col(rule.name) + 1)
    quality = 1 / (1 + F.exp(-odds))
    return voted.select(*counts.columns, "base_failed", quality.alias("quality"),
                        (~F.col("base_failed") & (quality >= keep_from)).alias("kept"))
