"""School and district reports built from the current enrollments."""
