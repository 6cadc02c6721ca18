"""Spark ML models trained on historical data and scored on held-out days or gameweeks."""
