"""Sentiment, rating and clustering models."""
