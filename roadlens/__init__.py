"""roadlens: road-collision analytics on Spark.

Strict raw loading, a tested star schema with marts, descriptive and
inferential statistics, class-balanced logistic models, spatial summaries and
filter-aware dashboard measures, all expressed as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
