"""A queryable history of a fantasy-football game, built on Spark from daily snapshots of its feeds."""

__version__ = "0.2.0"
