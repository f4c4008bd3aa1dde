"""Preparation of training text: filtering, deduplication, scoring, tokenisation, formatting and packing."""
