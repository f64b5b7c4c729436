"""User-level queries and multi-step jobs composed from the operators."""
