"""Preparing text and embeddings for training language models."""
