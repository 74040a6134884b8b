"""Checks and reconciliations that span several desks."""
