"""End-to-end jobs over a lake, and the named queries over a data folder."""
