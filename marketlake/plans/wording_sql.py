"""City names and review words stated in plain SQL (DuckDB dialect) over the raw tables."""

STANDARDISE_CITIES_SQL = r"""
WITH spellings AS (
  SELECT upper(trim(state)) AS state, city, count(*) AS n_rows,
         regexp_replace(trim(regexp_replace(lower(nfc_normalize(city)), '\s+', ' ', 'g')), ' ?/ ?[a-z]{2}$', '') AS plain
  FROM (SELECT customer_state AS state, customer_city AS city FROM raw_customers
        UNION ALL SELECT seller_state, seller_city FROM raw_sellers
        UNION ALL SELECT geolocation_state, geolocation_city FROM raw_geolocation)
  GROUP BY ALL),
forms AS (SELECT state, plain, strip_accents(plain) AS bare, sum(n_rows) AS n FROM spellings GROUP BY ALL),
best AS (SELECT * FROM forms QUALIFY row_number() OVER (PARTITION BY state, bare ORDER BY n DESC, plain DESC) = 1)
SELECT s.state, s.city, s.n_rows, b.plain AS standard_city
FROM spellings s JOIN best b ON s.state IS NOT DISTINCT FROM b.state AND strip_accents(s.plain) IS NOT DISTINCT FROM b.bare
"""

COMPLAINT_WORDS_SQL = r"""
WITH reviews AS (
  SELECT coalesce(review_score <= 2, false) AS low, list_distinct(regexp_extract_all(lower(nfc_normalize(
           concat_ws(chr(10), review_comment_title, review_comment_message))), '\p{L}[\p{L}\p{M}]*')) AS words
  FROM (SELECT * FROM raw_order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _ingest_seq) = 1)),
worded AS (SELECT * FROM reviews WHERE len(words) > 0)
SELECT word, count(*) AS n_reviews, count(*) FILTER (WHERE low) AS n_low,
       count(*) FILTER (WHERE low) / count(*) / nullif((SELECT avg(CAST(low AS INTEGER)) FROM worded), 0) AS lift
FROM (SELECT low, unnest(words) AS word FROM worded) GROUP BY word
"""
