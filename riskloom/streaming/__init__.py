"""Structured Streaming jobs. Each processes all available data and resumes when rerun on the same output directory."""
