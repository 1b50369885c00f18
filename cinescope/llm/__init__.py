"""Operators for preparing language-model training data from text, vector and chat tables."""
