"""Preparation of text for language-model training: filtering, deduplication, mixing and output."""
