"""Order analytics and A/B experiment evaluation on Apache Spark."""

from orderlift.experiment import Experiment

__all__ = ["Experiment"]
