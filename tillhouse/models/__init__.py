"""Prediction and scoring models trained on the cleaned tables. Feature engineering and training run in Spark."""
