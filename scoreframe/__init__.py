"""Credit-risk scoring on Spark: history features, model training, evaluation and scoring."""

__version__ = "0.1.0"
