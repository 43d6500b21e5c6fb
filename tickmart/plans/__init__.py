"""Composed jobs: table store, incremental refresh and the named query entry points."""
