"""Preparing text, pages and vectors for training language models."""
