"""Find licence notices in documents through a positional index of rare words.

Each notice template is indexed under the two rarest words of its key phrase (highest inverse
document frequency over the templates).  A document's occurrences of those words are turned into
the places where the template would have to start; places that both words agree on are kept, and
the key phrase is then compared word by word.  Everything is a column expression.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import lower_ascii, split_words

#: Everything in ASCII except digits and lower-case letters separates words.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Too frequent in any text to be worth an index entry.
COMMON = {"a", "and", "as", "by", "in", "is", "of", "the", "to", "under", "with"}


@dataclass(frozen=True)
class Notice:
    """A licence label, the usual wording of its notice and the phrase that must be present."""

    label: str
    wording: str
    key_phrase: str


def gpl_notices(version: int) -> tuple[Notice, ...]:
    """The ways in which notices name a version of the GNU General Public License."""
    name, terms = "gnu general public license", "under the terms of the"
    published = f"{name} as published by the free software foundation"
    return tuple(Notice(f"gpl-{version}", wording, phrase) for wording, phrase in (
        (f"licensed under the {name} version {version}", f"{name} version {version}"),
        (f"{terms} {published} either version {version} of the license", f"{published} either version {version}"),
        (f"{terms} {published} version {version}", f"{published} version {version}"),
        (f"{terms} version {version} of the {name}", f"version {version} of the {name}"),
        (f"licensed under the {name} v{version} 0", f"{name} v{version}"),
        (f"licensed under the gnu gpl version {version}", f"gpl version {version}"),
        (f"licensed under the gnu gpl v{version}", f"gpl v{version}"),
        (f"licensed under the gnu gplv{version}", f"gplv{version}"),
        (f"spdx license identifier gpl {version} 0", f"gpl {version} 0")))


#: The notices whose places are counted.
COUNTED = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)
#: Notices that add a label only.
FURTHER = (
    *gpl_notices(3),
    *gpl_notices(2),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    Notice("agpl-3", "gnu affero general public license as published by the free software foundation either version 3 of the license",
           "gnu affero general public license as published by the free software foundation either version 3"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("mpl-2", "licensed under the mozilla public license version 2 0", "mozilla public license version 2 0"),
    Notice("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "to any person obtaining a copy of this software"),
    Notice("mit", "spdx license identifier mit", "license identifier mit"),
    Notice("apache-2", "spdx license identifier apache 2 0", "license identifier apache 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
)


def anchors(notices: tuple[Notice, ...]) -> list[list[tuple[str, int]]]:
    """For each notice, the two rarest words of its key phrase with their places in it.

    Words that stand in most English texts come last, and of equally rare words the longer ones first.
    """
    frequency = Counter(w for n in notices for w in set(n.wording.split()) | set(n.key_phrase.split()))
    rarity = {w: math.log((1 + len(notices)) / c) for w, c in frequency.items()}
    found = []
    for notice in notices:
        first: dict[str, int] = {}
        for place, word in enumerate(notice.key_phrase.split()):
            first.setdefault(word, place)
        found.append(sorted(first.items(), key=lambda x: (x[0] in COMMON, -rarity[x[0]], -len(x[0]), x[1]))[:2])
    return found


def _places(notice: Notice, rare: list[tuple[str, int]], words: Column, hits: Column) -> Column:
    """Where a notice's key phrase starts, as word numbers from 0."""
    def starts_by(word: str, place: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["place"] - place)

    starts = [starts_by(word, place) for word, place in rare]
    agreed = starts[0] if len(starts) == 1 else F.array_intersect(*starts)
    phrase = notice.key_phrase.split()
    wanted = F.array(*map(F.lit, phrase))
    return F.filter(agreed, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == wanted))


def _likeness(notice: Notice, words: Column, places: Column) -> Column:
    """The largest share of the notice's usual wording that stands around its key phrase."""
    wording, phrase = notice.wording.split(), notice.key_phrase.split()
    before = next(i for i in range(len(wording)) if wording[i:i + len(phrase)] == phrase)

    def share(start: Column) -> Column:
        found = [F.coalesce(F.get(words, start + (i - before)) == w, F.lit(False)) for i, w in enumerate(wording)]
        return sum(f.cast("int") for f in found) / float(len(wording))

    return F.array_max(F.transform(places, share))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  counted: tuple[Notice, ...] = COUNTED, further: tuple[Notice, ...] = FURTHER) -> DataFrame:
    """Licence notices per document, over whole texts.

    Returns ``doc_id, n_words, n_base`` (places of the counted key phrases), ``first_word,
    last_word`` (their smallest and largest start; null without any), ``base_labels, labels``
    (sorted, comma-joined, empty without any) and ``score`` (the largest share of a notice's usual
    wording found in place).  Null and empty texts have no words and no labels.  Repeated rows are
    scanned each for itself; other columns are ignored.
    """
    notices = (*counted, *further)
    rare = anchors(notices)
    rare_words = sorted({word for pair in rare for word, _ in pair})
    no_hits = F.expr("cast(array() as array<struct<place:int,word:string>>)")

    worded = docs.select(F.col(id_column).alias("doc_id"),
                         split_words(lower_ascii(F.col(text_column)), WORD_BREAKS).alias("words"))
    hit = worded.select("doc_id", "words", F.when(
        F.arrays_overlap("words", F.array(*map(F.lit, rare_words))),
        F.filter(F.transform("words", lambda w, i: F.struct(i.alias("place"), w.alias("word"))),
                 lambda h: h["word"].isin(rare_words))).otherwise(no_hits).alias("hits"))
    words, hits = F.col("words"), F.col("hits")
    none = F.expr("cast(array() as array<int>)")
    placed = hit.select("doc_id", "words", *(
        F.when(F.size(hits) > 0, _places(n, r, words, hits)).otherwise(none).alias(f"places_{k}")
        for k, (n, r) in enumerate(zip(notices, rare))))

    base = F.concat(*(F.col(f"places_{k}") for k in range(len(counted))))
    label = lambda k: F.when(F.size(f"places_{k}") > 0, F.lit(notices[k].label))
    joined = lambda ks: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*map(label, ks))))), ",")
    return placed.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base).cast("bigint").alias("first_word"), F.array_max(base).cast("bigint").alias("last_word"),
        joined(range(len(counted))).alias("base_labels"), joined(range(len(notices))).alias("labels"),
        F.greatest(*(F.when(F.size(f"places_{k}") > 0, _likeness(n, words, F.col(f"places_{k}"))).otherwise(0.0)
                     for k, n in enumerate(notices))).alias("score"))
