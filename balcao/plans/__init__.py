"""Scheduled pipeline jobs, each of which processes several warehouse layers."""
