"""Reusable operators that tolerate key skew."""
