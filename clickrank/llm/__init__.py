"""Operators that prepare text and chat corpora for training language models."""
