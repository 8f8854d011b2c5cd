"""Spark ML models trained on material movements.

Each job publishes its predictions to a `TableFolder`, together with the fitted model and an `Evaluation`
that compares the model with a simple baseline on held-out data.
"""
