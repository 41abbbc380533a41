"""Data quality reports for the change feeds: invalid records, arrival lag and hot keys."""
