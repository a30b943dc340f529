"""Preparation of text corpora for training language models.

Operators take DataFrames and column names; ``queries`` applies them to the tables of a
root folder. Nothing else in the library imports this package.
"""
