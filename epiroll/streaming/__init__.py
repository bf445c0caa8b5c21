"""The loads driven by Structured Streaming over arriving feed files."""
