"""Preparation of training text: scoring, cleaning, de-duplication, mixing and chat formatting."""
