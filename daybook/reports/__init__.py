"""Audit and analytics reports. Each takes DataFrames and returns one without modifying tables."""
