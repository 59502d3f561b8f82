"""toxlens: comment-toxicity analytics as Spark DataFrame jobs.

The package profiles a table of rated comments, derives text features,
draws reproducible splits and class-balanced samples, builds TF-IDF and
sequence encodings, trains and applies Naive Bayes, linear and neural
classifiers, and compares their quality by class, subgroup and experiment.

Layout:
  functions/  Column builders (hashing, text features, rounding)
  operators/  DataFrame-in, DataFrame-out operators
  sources/    table readers, CSV/delimited IO, table and model stores
  plans/      end-to-end jobs over a folder of tables, one per report
  streaming/  Structured Streaming jobs over delivered comments
"""

__version__ = "0.1.0"
