"""Composite plans: technical layer, joined layer, training data and listings."""
