"""End-to-end pipelines for each desk, from the raw sheets to the report and the summary tables.

A run is identified by its period or batch. Reruns with the same output directory are idempotent:
completed steps are skipped and nothing is appended twice. To reprocess a period after the sheets
have been corrected, use a new ``run_id``.
"""
