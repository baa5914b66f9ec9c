"""Structured Streaming jobs over arriving trip rows and GPS fixes."""
