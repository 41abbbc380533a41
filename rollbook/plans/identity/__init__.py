"""Entity resolution: identify student ids that refer to the same person."""
