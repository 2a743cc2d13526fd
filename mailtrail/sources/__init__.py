"""Batch and streaming readers for the landing area and the stored tables."""
