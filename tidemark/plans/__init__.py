"""Named jobs: each composes sources and operators into one result table."""
