"""Operators for preparing language-model training data: quality rules,
deduplication, source mixing, tokenizing, sharding and chat formatting."""
