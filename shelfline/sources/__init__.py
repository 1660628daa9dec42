"""Read input tables, materialize intermediate results and publish outputs."""
