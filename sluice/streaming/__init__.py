"""Structured Streaming jobs: continuous loads, running word counts and log forwarding."""
