"""Scoring, segmentation and recommendation models. Each is saved, then loaded for inference."""
