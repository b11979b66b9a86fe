"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`farebox.llm.jobs` applies them
to a folder of corpus tables.
"""
