"""Jobs that run tables of key and range lookup requests against the views."""
