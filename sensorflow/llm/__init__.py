"""Preparation of language-model training data on Spark DataFrames.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` of a data folder.
"""
