"""Structured Streaming versions of the checks, summaries and leaderboard."""

__all__ = []
