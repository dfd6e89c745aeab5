"""Datasets for the commercial, pricing and customer success reports."""
