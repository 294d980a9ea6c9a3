"""DataFrame-to-DataFrame transformations over the community tables."""
