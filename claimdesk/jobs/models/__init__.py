"""Models trained on historical claims to flag new claims for review."""
