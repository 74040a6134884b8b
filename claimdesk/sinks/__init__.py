"""Writers for saved tables, the inconsistency report and exports. Existing output is never deleted."""
