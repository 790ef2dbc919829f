"""Preparation of text corpora for language models: extraction, filtering, de-duplication and tokenising."""
