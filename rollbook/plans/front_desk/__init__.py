"""Jobs for the front-desk JSON topics, whose messages are joined within a time window."""
