"""Batch validation and processing of logged report service requests."""
