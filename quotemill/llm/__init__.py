"""Preparation of language-model training data: cleaning, deduplication,
scoring, mixing, tokenising, archiving and chat formatting of text tables."""
