"""Scoring models used by segments and the real-time trigger."""
