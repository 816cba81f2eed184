"""Fitted features, validation splits, classifiers and evaluation."""
