"""DataFrame transformations used to build the jobs, independent of storage paths."""
