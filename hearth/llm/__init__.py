"""Operators that turn a document corpus into language-model training data.

Each module holds one operator as plain functions from DataFrames to
DataFrames, and the job that applies it to the landed tables of a folder:

  language        predicted language of every text
  archives        web archives with Zstandard frames, written and read back
  line_chunks     repeated runs of lines removed across documents
  vector_search   exact nearest rows by inner product
  token_files     entropy-coded files of token ids
  mixing          sources mixed to target weights
  toxicity        chained classifiers for unwanted text
  near_duplicates classes of texts that are nearly the same
  quality         additive model of text quality
  contamination   benchmark passages found in documents
  conversations   conversations repaired with the fewest edits
  quality_rules   learned decision lists that keep or drop texts
  lexical_search  documents ranked by the words of search texts

Tables given to the operators may have any other columns; names that begin with an
underscore are reserved.

Functions of this package that run in Python workers are sent to them with the
job, so executors need none of it installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
