"""Structured Streaming jobs over the policy feed and the claim outcomes."""
