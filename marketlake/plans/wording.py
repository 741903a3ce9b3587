"""What people typed: city names in their many spellings, and the words of reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import lower_composed, without_accents
from marketlake.operators.dedupe import keep_first
from marketlake.session import staged

#: Each table's columns for the place of a row.
PLACES = {"raw_customers": ("customer_state", "customer_city"), "raw_sellers": ("seller_state", "seller_city"),
          "raw_geolocation": ("geolocation_state", "geolocation_city")}
#: A review with at most this score is a complaint.
LOW_SCORE = 2


def standardise_cities(raw) -> DataFrame:
    """One standard name for all spellings of a city, over customers, sellers and geolocation.

    Spellings that differ in case, accents, white space or an appended "/ SP" name one city of a state;
    hyphens, apostrophes and misspellings keep cities apart.  The standard name is the most frequent
    spelling in lower case, and of equally frequent ones the last in code point order.  Rows are counted
    per spelling first, so text is only compared once per spelling.  A null city has a null name.
    Columns: state (upper case, trimmed), city (as stored), n_rows, standard_city.
    """
    stored = reduce(DataFrame.unionByName, [
        raw[table].select(F.col(state).alias("state"), F.col(city).alias("city")) for table, (state, city) in PLACES.items()])
    trimmed = F.upper(F.regexp_replace("state", r"(?U)^\s+|\s+$", ""))
    spellings = stored.groupBy("state", "city").agg(F.count("*").alias("n")).groupBy(trimmed.alias("state"), "city").agg(F.sum("n").alias("n_rows"))
    spaced = F.trim(F.regexp_replace(lower_composed("city"), r"(?U)\s+", " "))
    named = spellings.withColumn("plain", F.regexp_replace(spaced, " ?/ ?[a-z]{2}$", "")).withColumn("bare", without_accents("plain"))
    named = staged(named, "cities")
    best = named.groupBy("state", "bare", "plain").agg(F.sum("n_rows").alias("n")).groupBy(
        F.col("state").alias("_state"), F.col("bare").alias("_bare")).agg(F.max(F.struct("n", "plain"))["plain"].alias("standard_city"))
    same = F.col("state").eqNullSafe(F.col("_state")) & F.col("bare").eqNullSafe(F.col("_bare"))
    return named.join(best, same).select("state", "city", "n_rows", "standard_city")


def complaint_words(raw_order_reviews: DataFrame) -> DataFrame:
    """Every word of the reviews with how much more often than usual its reviews are complaints.

    A review counts once, in its first received row, and once per word.  Words are runs of letters with
    their accents, in title and message, in lower case.  ``lift`` is the share of low scores among the
    word's reviews over that among all reviews with words; null when no review is low.  Columns: word,
    n_reviews, n_low, lift.
    """
    text = lower_composed(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    low = F.coalesce(F.col("review_score") <= LOW_SCORE, F.lit(False))
    reviews = staged(keep_first(raw_order_reviews, ["review_id"]).select(low.alias("low"), words.alias("words")).where("size(words) > 0"),
                     "review-words")
    n_all, n_all_low = reviews.agg(F.count("*"), F.count_if("low")).first()
    counts = reviews.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n_reviews"), F.count_if("low").alias("n_low"))
    lift = F.try_divide(F.col("n_low") / F.col("n_reviews"), F.lit(n_all_low / n_all if n_all else 0.0))
    return counts.select("word", "n_reviews", "n_low", lift.alias("lift"))
