"""Recommendations: datasets, the matrix factorization model, evaluation, serving and baselines."""

NUM_RECOMMENDATIONS = 12
