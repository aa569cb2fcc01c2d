"""Preparation of text for training language models: cleaning, de-duplication, scoring, mixing, packing."""
