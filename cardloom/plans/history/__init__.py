"""Change tracking across snapshots."""
