"""Preparing text corpora for model training: each module holds one operation,
``jobs`` runs them over the stored tables."""
