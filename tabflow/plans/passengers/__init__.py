"""Passenger survival: model training on passenger lists and request scoring."""
