"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and the
ready-made job over the standard tables that applies it.
"""
