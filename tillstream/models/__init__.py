"""Prediction, recommendation, segmentation and forecasting models trained on events."""
