"""Community user analytics on Spark.

The package turns question-and-answer community data (user accounts, posts, badge
awards and the badge catalogue, either as typed tables or as raw XML dump lines)
into per-user badge and post counters, user profiles, clustering features and a
two-group segmentation computed by an exact integer two-means.

Sub-packages:

* ``functions``  - column expressions shared by the operators (attribute
  extraction, validated numbers, truncating division, sample keys).
* ``operators``  - DataFrame-to-DataFrame transformations: badges, posts,
  profiles, features, sampling and the two-means.
* ``sources``    - loaders for raw dumps and saved keyed text, text exports,
  and write-once stage outputs.
* ``plans``      - end-to-end jobs over a folder of tables or dumps.
* ``streaming``  - Structured Streaming versions of the counting and ingest jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
