"""End-to-end jobs that read sources, apply operators and publish tables to a `TableFolder`."""
