"""Table maintenance: merging, compacting, restating, reconciling and rebuilding."""
