"""Readers for the raw shop collections and the loose JSON document feed."""
