"""Training, persistence and inference for rating models and text encoders on Spark."""
