"""Transforms over trip and weather DataFrames; none of them writes."""
