"""Named jobs: each reads a data folder and returns its result DataFrame."""
