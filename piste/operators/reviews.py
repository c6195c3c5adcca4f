"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.functions.text import plain_text
from piste.operators.acceptance import ACCEPTED_SQL, valid_ratings
from piste.operators.reports import mean_rating
from piste.operators.sqlmath import half_up_quotient
from piste.sources.tables import Tables

# Letters of any script, each with the marks that no composed letter holds.
WORD = "(?:\\p{L}\\p{M}*)+"


def review_words(t: Tables) -> DataFrame:
    """Every word of the reviews, in how many reviews it stands and the mean rating of those.

    Case does not matter and accents do, however they are stored. A review counts once for a word that it repeats.
    Counts are summed before they are shuffled, so a word in every review costs no more than another.
    """
    reviews = valid_ratings(t).where(F.col("rating").isNotNull() & F.col("review").isNotNull())
    words = F.array_distinct(F.regexp_extract_all(plain_text("review"), F.lit(WORD), F.lit(0)))
    return (
        reviews.select("rating", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("reviews"), mean_rating(F.col("rating")).alias("average_rating"))
    )


REVIEW_WORDS_SQL = ACCEPTED_SQL + f"""
, word AS (
  SELECT rating, unnest(list_distinct(regexp_extract_all(nfc_normalize(lower(review)), '{WORD}'))) AS word
  FROM valid_rating WHERE rating IS NOT NULL AND review IS NOT NULL
)
SELECT word, count(*) AS reviews, CAST({half_up_quotient("sum(rating)", "count(*)", 4)} AS DECIMAL(14,4)) AS average_rating
FROM word GROUP BY word
"""
