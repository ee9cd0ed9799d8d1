"""Fitted models and statistical tests on the 30-minute series."""
