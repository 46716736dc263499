"""A PySpark engine for user-item rating data: profiling, cohorts, leaderboards and exact cosine neighbours."""

__version__ = "0.3.2"
