"""Operators that prepare a text corpus for training a language model.

``quality`` and ``toxicity`` score documents. ``simhash``, ``substring_dedup`` and ``suffix_dedup`` deduplicate
documents and passages. ``mixing`` samples a weighted mix of sources and ``bpe`` tokenizes it.
``warc`` archives web pages, and ``quantized_search`` and ``segment_search`` run nearest-neighbour vector search.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
