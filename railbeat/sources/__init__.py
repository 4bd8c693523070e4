"""I/O for input tables, the message topic, output tables and staging directories."""
