"""Evaluation of logged runs and published models against the labels."""
