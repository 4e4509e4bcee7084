"""filmlens: film catalogue analytics on Apache Spark.

Flattens raw film and credit records (JSON list cells) into a typed films
table, then ranks actors and directors, finds recurring collaborations,
tracks yearly trends, counts stemmed plot keywords, merges the film change
feed, recomputes ratings from vote events, analyses the co-star graph and
trains a few models.  Runnable jobs live in :mod:`filmlens.plans.jobs`,
:mod:`filmlens.plans.reports` and :mod:`filmlens.streaming.jobs`.
"""
