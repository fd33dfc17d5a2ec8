"""Scoring models for customers and orders, trained on the full dataset in Spark."""
