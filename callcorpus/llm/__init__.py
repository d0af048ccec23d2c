"""Preparation of text for training language models: cleaning, de-duplication, packing, archives."""
