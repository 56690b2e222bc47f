"""Preparing text, vectors and crawl records for language-model training.

Each module holds one operator over DataFrames. ``queries`` applies them with production
parameters to the tables of one folder.
"""
