"""quarry: batch and streaming analytics on Spark for three kinds of data work.

* Grid cubes: hourly electricity readings parsed, merged to current cells,
  laid out as dense area-by-hour cubes, aligned to one clock, rolled up by
  day or hour of day and fitted with trend lines.
* Essay text mining: profile essays cleaned, tokenized, stemmed and weighted
  by TF-IDF, then a cross-validated classification tree, PCA and k-means.
* Book ratings: profiling, cleaning into a dense rating matrix, and user- and
  item-based collaborative filtering with held-out evaluation.

Operators are functions from DataFrames to lazy DataFrames
(``quarry.operators``); whole jobs that read the raw tables, write their
intermediate tables and return a result live in ``quarry.plans``;
``quarry.streaming`` holds the Structured Streaming jobs.
"""

__all__ = ["session"]
