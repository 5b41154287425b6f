"""Operators that turn a table of raw texts into language-model training data."""
