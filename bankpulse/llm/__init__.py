"""Preparation of training text at corpus scale: cleaning, de-duplication, mixing, tokens and search."""
