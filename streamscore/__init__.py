"""streamscore: train classifiers on tables and text, evaluate them, and score
message streams with the saved models, all as Spark DataFrame, MLlib and
Structured Streaming jobs."""

__version__ = "0.2.0"
