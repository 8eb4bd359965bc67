"""Structured Streaming jobs. Each keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off without losing or double counting rows."""
