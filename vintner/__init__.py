"""vintner: the lifecycle of a wine-grade regression model on Spark.

Features from landed lab exports, seeded random-forest search with MLlib,
runs and model registry as tables, stage gates, validation, promotion and
batch or streaming scoring -- all as DataFrame plans.  See the README for
the layout; ``python -m vintner --help`` runs any report or job.
"""

__version__ = "0.1.0"
