"""Analyses beyond the standard reports. Unless stated otherwise, `sales` holds valid sales only."""
