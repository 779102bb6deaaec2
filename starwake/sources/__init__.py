"""Storage layer: archive files, stored tables and the data lake that groups them."""
