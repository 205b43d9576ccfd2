"""Validate and preprocess labelled text, train classifiers and run inference with Spark."""

__version__ = "0.1.0"
