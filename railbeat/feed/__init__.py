"""Convert feed polls to snapshot messages, and flatten those messages into rows."""
