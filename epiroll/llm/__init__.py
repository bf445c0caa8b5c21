"""Training-data preparation: filters, classifiers, deduplication, language-model scores, mixing and packing.

Each module holds one operator on DataFrames of texts; ``jobs`` applies them to
the ``documents`` and ``pages`` tables.  The package builds on
``epiroll.session`` and nothing else in the library depends on it.
"""
