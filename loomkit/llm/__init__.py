"""Operators for preparing language-model training text: deduplication,
quality and toxicity filters, extraction, tokenisation, mixing and chat
formatting.  Nothing outside this subpackage depends on it."""
