"""Plans: the study wiring, named queries, stage jobs, table store and dashboard views."""
