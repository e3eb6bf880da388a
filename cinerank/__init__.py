"""cinerank: movie recommendations as distributed Spark jobs.

The package loads (user, item, rating) triples, trains matrix-factorisation
models with Spark ML's ALS, stores factor models safely, and answers
recommendation questions (known users, anonymous visitors, similar items,
held-out error) as DataFrame plans that scale with the ratings feed.

Layout:

* ``cinerank.functions`` - column expressions (strict parsers, dot products).
* ``cinerank.sources``   - readers and writers (rating files, the ratings
  feed, JDBC, the factor-model store, JSON exports, result tables).
* ``cinerank.operators`` - the data operators (split and shift, training,
  top-N scoring, ranking, visitor preferences, recommendations, skew-aware
  joins, evaluation).
* ``cinerank.plans``     - end-to-end jobs that read tables from a folder and
  return a DataFrame, one per supported question.
* ``cinerank.streaming`` - Structured Streaming versions of the jobs.
"""

from cinerank.settings import TrainSettings

__all__ = ["TrainSettings"]
