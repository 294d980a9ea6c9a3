"""End-to-end jobs over a folder of community tables or raw dumps."""
