"""Operators that turn a corpus of web pages and documents into language-model training data."""
