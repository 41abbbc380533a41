"""Jobs that build the current student, enrollment and profile views and report on the profile join."""
