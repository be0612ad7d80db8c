"""Operators over DataFrames: sample checks, metrics, profiles, the forest, requests."""
