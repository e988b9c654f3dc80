"""Preparation of text collections for language-model training.

Each module holds one operation over a table of documents (or vectors): exact
search, quality and toxicity scoring, decontamination, secret scans, token
counts, sharding, SentencePiece coding, and removal of repeated passages and
near-duplicate documents. `jobs` applies each to the tables of a data folder.
"""
