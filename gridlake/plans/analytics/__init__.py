"""Reports on generation, load, trade and grid topology."""
