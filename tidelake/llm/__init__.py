"""Preparing text for language-model training: cleaning, deduplication, tokens and packed sequences."""
