"""NumPy routines that tasks apply to one batch, shard, tile or block of bounded size."""
