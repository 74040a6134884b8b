"""Jobs for the payments desk, which records claim payments."""
