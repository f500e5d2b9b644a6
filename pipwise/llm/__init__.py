"""Operators that clean, deduplicate, mix and pack text for language-model training."""
