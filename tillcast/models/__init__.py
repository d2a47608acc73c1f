"""Statistical and machine learning models of revenue and weather."""
