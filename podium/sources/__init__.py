"""Loaders for raw dumps and saved keyed text, text exports and stage outputs."""
