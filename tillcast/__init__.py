"""Analyse the daily revenue of a chain of shops against weather and holidays using Spark."""
