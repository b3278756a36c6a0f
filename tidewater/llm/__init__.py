"""Preparing text corpora for language-model training: deduplication, language
identification, tokenization, scoring, packing and vector search."""
