"""Structured Streaming jobs that keep play, schedule, team-week and accuracy tables current."""
