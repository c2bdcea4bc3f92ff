"""Cleaning, deduplicating and packing a text corpus for language-model training.

Every module holds one operation over a table of documents; ``queries`` runs
each of them on a folder of Parquet tables. Nothing outside this package
imports it.
"""
