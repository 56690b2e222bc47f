"""Analyses over the star schema: pay summaries, label usage, co-use graphs and models."""
