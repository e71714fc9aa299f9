"""Readers for the input tables and derived zones."""
