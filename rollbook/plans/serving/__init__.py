"""Jobs for the serving table, which holds one row per student."""
