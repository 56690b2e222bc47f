"""Incremental and streaming loads and monitors over landing exports."""
