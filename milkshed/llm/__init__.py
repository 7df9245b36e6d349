"""Operators that turn a text corpus into training data for language models.

* Scoring: ``language``, ``quality``, ``language_model``.
* Cleaning: ``simhash``, ``suffixes``, ``decontamination``.
* Output: ``mixing``, ``sharding``, ``token_store``.
* Search: ``neighbours``.

Operators take and return DataFrames; ``queries`` applies each to the tables in a directory. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
