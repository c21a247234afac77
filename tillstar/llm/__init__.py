"""Corpus preparation for language-model training: de-duplication, filtering, scoring, tokens and shards."""
