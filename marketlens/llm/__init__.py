"""Operators that turn a web-scale corpus into language-model training data."""
