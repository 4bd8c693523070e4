"""Infer individual trains from departure listings, since the feed has no train IDs."""
