"""Operators that clean and measure text corpora for language-model training."""
