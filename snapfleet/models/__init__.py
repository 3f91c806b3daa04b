"""Models for planning storage capacity, backup windows and schedules."""
