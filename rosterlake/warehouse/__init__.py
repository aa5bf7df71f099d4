"""HR warehouse tables, data quality rules and the daily load pipeline."""
