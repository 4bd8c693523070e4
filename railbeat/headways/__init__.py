"""Headways (times between departures) and derived statistics, baselines and disruptions."""
