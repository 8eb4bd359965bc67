"""Readers for the raw line formats. Each returns typed rows plus a quarantine of
the lines it could not parse, with a reason, so nothing is silently lost."""
