"""Spark jobs that turn captured social-feed responses into a catalogue of posts, and report on it."""

__version__ = "0.1.0"
