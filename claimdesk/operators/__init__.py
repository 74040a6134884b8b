"""Reusable DataFrame operators for building jobs. All of them tolerate heavily skewed keys."""
