"""Operational reports: freshness, headway summaries and gap alerts."""
