"""Read-only reports for the dashboards, the map and the data-quality checks."""
