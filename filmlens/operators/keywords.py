"""Plot-keyword corpora, Porter stems and word frequencies.

A film's keywords form one line of text: its pipe-joined keyword names with
the pipes turned into spaces.  Tokens are the runs of non-white-space
characters; each token is Porter-stemmed, and a stem is split again into
words (runs of letters, digits, underscore and apostrophe), so 'sci-fi' is
one token but two words.

The counting jobs count tokens first and stem afterwards, so the Python
stemmer runs over the vocabulary, not the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.functions import porter
from filmlens.functions.nested import split_names
from filmlens.functions.text import extract_words, keywords_to_text, split_whitespace
from filmlens.operators.catalog import FILMS_CTE
from filmlens.operators.cohorts import COHORTS_CTE, in_cohort


def cohort_keyword_corpus(films: DataFrame) -> DataFrame:
    """(era, band, id, text): one keyword line per film of the four cohorts."""
    return in_cohort(films).select("era", "band", "id", keywords_to_text("plot_keywords").alias("text"))


def cohort_stem_corpus(corpus: DataFrame) -> DataFrame:
    """(era, band, id, stems): each film's tokens stemmed, order and repeats kept."""
    return corpus.select("era", "band", "id", porter.stem_tokens(split_whitespace("text")).alias("stems"))


def stem_words(films: DataFrame) -> DataFrame:
    """(token, stem) for every distinct keyword token, kept exactly as written."""
    tokens = films.select(F.explode(split_whitespace(keywords_to_text("plot_keywords"))).alias("token"))
    return tokens.distinct().select("token", porter.stem("token").alias("stem"))


def token_totals(corpus: DataFrame) -> DataFrame:
    """Stems per cohort.  Stemming maps one token to one stem, so tokens are counted."""
    return corpus.groupBy("era", "band").agg(
        F.sum(F.size(split_whitespace("text"))).cast("long").alias("tokens")
    )


def vocabulary_size(corpus: DataFrame, name: str) -> DataFrame:
    """Pieces and different pieces per cohort of a corpus read as lines of text."""
    pieces = corpus.select("era", "band", F.explode_outer(split_whitespace("value")).alias("piece"))
    return pieces.groupBy("era", "band").agg(
        F.count("piece").alias(name), F.count_distinct("piece").alias(f"distinct_{name}")
    )


def _stemmed_word_counts(token_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Turn (keys..., token, n) counts into (keys..., word, counts) over stems."""
    stemmed = token_counts.withColumn("stem", porter.stem("token"))
    words = stemmed.select(*keys, F.explode(extract_words("stem")).alias("word"), "n")
    return words.groupBy(*keys, "word").agg(F.sum("n").cast("long").alias("counts"))


def keyword_word_counts(films: DataFrame, keys: list[str]) -> DataFrame:
    """Stemmed keyword word counts per group of ``keys`` columns of ``films``."""
    tokens = films.select(*keys, F.explode(split_whitespace(keywords_to_text("plot_keywords"))).alias("token"))
    token_counts = tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))
    return _stemmed_word_counts(token_counts, keys)


def keyword_trends(corpus: DataFrame) -> DataFrame:
    """(era, band, word, counts): stemmed keyword words per cohort."""
    tokens = corpus.select("era", "band", F.explode(split_whitespace("text")).alias("token"))
    token_counts = tokens.groupBy("era", "band", "token").agg(F.count(F.lit(1)).alias("n"))
    return _stemmed_word_counts(token_counts, ["era", "band"])


def keyword_band_compare(trends: DataFrame) -> DataFrame:
    """(era, word, high_counts, low_counts) from the cohort word counts."""
    return trends.groupBy("era", "word").agg(
        F.sum(F.when(F.col("band") == "high", F.col("counts")).otherwise(0)).cast("long").alias("high_counts"),
        F.sum(F.when(F.col("band") == "low", F.col("counts")).otherwise(0)).cast("long").alias("low_counts"),
    )


def yearly_keyword_counts(films: DataFrame) -> DataFrame:
    """(year, word, counts): stemmed keyword words per release year."""
    return keyword_word_counts(films.where(F.col("year").isNotNull()), ["year"])


def word_count(films: DataFrame) -> DataFrame:
    """(word, counts): lower-cased words of every overview and tagline."""
    words = F.concat(extract_words("overview"), extract_words("tagline"))
    return films.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def keyword_sets(films: DataFrame) -> DataFrame:
    """(id, keywords): each film's distinct trimmed, lower-cased keyword names."""
    return films.select("id", F.array_distinct(split_names("plot_keywords")).alias("keywords"))


def keyword_pairs(films: DataFrame, min_films: int = 3) -> DataFrame:
    """Unordered keyword pairs held together by at least ``min_films`` films.

    A pair can only reach the threshold if both keywords do, so keywords used
    by fewer films are dropped first (a semi-join on the frequent keywords).
    Each film then emits the pairs of its own remaining keywords, a number
    bounded by the size of that film's list, and the pairs are counted with a
    map-side partial aggregate.
    """
    sets = keyword_sets(films)
    exploded = sets.select("id", F.explode("keywords").alias("kw"))
    frequent = exploded.groupBy("kw").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_films)
    kept = exploded.join(frequent.select("kw"), "kw", "left_semi")
    per_film = kept.groupBy("id").agg(F.array_sort(F.collect_list("kw")).alias("kws"))
    n = F.size("kws")
    pairs = per_film.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), n - 1),
                    lambda i: F.transform(
                        F.slice("kws", i + 2, n),
                        lambda b: F.struct(F.get("kws", i).alias("keyword_a"), b.alias("keyword_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.keyword_a", "p.keyword_b")
    counted = pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("films"))
    return counted.where(F.col("films") >= min_films)


def approx_distinct_keywords_by_year(films: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year: exact film count and a HyperLogLog++ estimate of distinct keywords."""
    dated = films.where(F.col("year").isNotNull())
    rows = dated.select("year", F.posexplode_outer(split_names("plot_keywords")).alias("pos", "kw"))
    # Each film contributes exactly one row at position 0, or one NULL row
    # when it has no keywords, so counting those counts films.
    first_of_film = F.coalesce(F.col("pos") == 0, F.lit(True))
    return rows.groupBy("year").agg(
        F.count(F.when(first_of_film, F.lit(1))).alias("films"),
        F.approx_count_distinct("kw", rsd).alias("keywords"),
    )


def approx_top_keywords(films: DataFrame, support: float = 0.002) -> DataFrame:
    """Stemmed keyword words whose share of all occurrences is at least ``support``.

    Counts come from a map-side combined aggregate, so they are exact; the
    threshold is applied against the exact total.
    """
    counts = keyword_word_counts(films.withColumn("_all", F.lit(1)), ["_all"]).drop("_all")
    total = counts.select(F.sum("counts")).scalar()
    return counts.where(F.col("counts") >= total * F.lit(support)).select("word", "counts")


# Equivalent SQL (DuckDB) over the raw tables, for the queries that need no stemmer.

_CORPUS_CTE = """corpus AS (
  SELECT era, band, id, replace(coalesce(plot_keywords, ''), '|', ' ') AS text
  FROM cohorts WHERE era IS NOT NULL AND band IS NOT NULL
)"""

COHORT_KEYWORD_CORPUS_SQL = f"WITH {FILMS_CTE}, {COHORTS_CTE}, {_CORPUS_CTE}\nSELECT * FROM corpus"

TOKEN_TOTALS_SQL = f"""WITH {FILMS_CTE}, {COHORTS_CTE}, {_CORPUS_CTE}
SELECT era, band, CAST(sum(len(regexp_extract_all(text, '[^ \\t\\n\\r\\x0B\\f]+'))) AS BIGINT) AS tokens
FROM corpus GROUP BY era, band"""

WORD_COUNT_SQL = f"""WITH {FILMS_CTE},
w AS (
  SELECT unnest(regexp_extract_all(overview, '[\\p{{L}}\\p{{N}}_'']+')) AS word FROM films
  UNION ALL SELECT unnest(regexp_extract_all(tagline, '[\\p{{L}}\\p{{N}}_'']+')) FROM films
)
SELECT lower(word) AS word, count(*) AS counts FROM w GROUP BY lower(word)"""

KEYWORD_PAIRS_SQL = f"""WITH {FILMS_CTE},
k AS (
  SELECT DISTINCT id, kw FROM (
    SELECT id, lower(trim(unnest(string_split(plot_keywords, '|')))) AS kw FROM films
  ) WHERE kw <> ''
)
SELECT a.kw AS keyword_a, b.kw AS keyword_b, count(*) AS films
FROM k a JOIN k b ON a.id = b.id AND a.kw < b.kw
GROUP BY a.kw, b.kw HAVING count(*) >= 3"""
