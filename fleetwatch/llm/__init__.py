"""Operators that prepare text corpora for training language models: fingerprints, duplicate
removal, quality and language scores, token counts, licence scans and source mixing."""
