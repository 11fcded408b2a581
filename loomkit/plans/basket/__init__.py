"""Grocery reorder jobs: cleaning, history features, model inputs, scoring
and the predicted baskets."""
