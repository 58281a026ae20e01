"""Preparation of text for training language models: cleaning, de-duplication,
scoring, formatting, sharding and packing of documents and conversations."""
