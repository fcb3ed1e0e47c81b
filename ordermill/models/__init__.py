"""Threshold, segmentation and prediction models trained on order data."""
