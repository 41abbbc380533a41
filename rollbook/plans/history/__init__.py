"""Jobs that track record change history."""
