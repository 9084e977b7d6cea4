"""Storage I/O for quote files, snapshots, the sector file and stored tables."""
