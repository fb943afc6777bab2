"""Preparation of text for language-model training: filters, similarity joins, token output and formats."""
