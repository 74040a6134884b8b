"""Jobs for the objections desk, which records denied claims."""
