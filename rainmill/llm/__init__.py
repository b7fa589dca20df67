"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and the job that runs
it over the stored tables.  Nothing else in the library imports this package.
"""
