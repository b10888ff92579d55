"""Structured Streaming upkeep of the contact-outcome log."""
