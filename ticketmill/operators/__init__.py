"""Source-independent DataFrame transformations."""
