"""kestrel: feature engineering and machine learning jobs on Spark DataFrames.

Layout:
  sources/    readers and writers for tables, LIBSVM lines, delimited text and baskets
  functions/  column-expression builders (vectors, text, numeric transforms)
  operators/  DataFrame -> DataFrame operators (dedup, splits, features, learners,
              similarity joins, basket mining, metrics, model reports)
  plans/      end-to-end jobs over named tables, each returning one DataFrame
  streaming/  Structured Streaming jobs (current-rating upsert, spam scoring)
"""

__version__ = "0.1.0"
