"""Reusable DataFrame transformations that stay well distributed under heavy key skew."""
