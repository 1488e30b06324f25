"""Named analyses over the input tables, and standalone jobs that run them path to path."""
