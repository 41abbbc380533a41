"""Jobs that inspect, rewrite and publish topics."""
