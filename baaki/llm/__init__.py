"""Preparation of text corpora for training language models.

Each module holds one operator; ``reports`` runs them over a folder of tables.
Nothing outside this package depends on it.
"""
