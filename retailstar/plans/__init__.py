"""Job plans: star build, warehouse refresh, reports, checks, ingest and upkeep."""
