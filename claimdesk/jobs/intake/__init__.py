"""Jobs for the intake department, which registers new claims and sets their reserves."""
