"""Sources: table folders, change topics and full-copy snapshots."""
