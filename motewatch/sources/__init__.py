"""Data sources: archived tables, topics, the country lookup and landed feed responses."""
