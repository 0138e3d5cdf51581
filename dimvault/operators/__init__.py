"""DataFrame operators of the loads: batch preparation, keys, Type 1 and Type 2 merges, facts."""
