"""Initial loads, incremental loads and load audits for the warehouse tables."""
