"""Structured Streaming versions of staging, refresh, scoreboard and quality counters."""
