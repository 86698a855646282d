"""Preparation of text corpora for training: deduplication, filters, tokens, shards and archives."""
