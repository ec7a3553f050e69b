"""DataFrame-level operators: nesting, envelopes, snapshots, networks and sketches."""
