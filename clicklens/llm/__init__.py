"""Preparation of text corpora for language-model training: filters,
de-duplication, tokenising, token files, packing and vector search. Each
module holds one operator; ``queries`` applies them to the stored tables."""
