"""Operators for preparing text corpora, vectors and conversations for language-model training."""
