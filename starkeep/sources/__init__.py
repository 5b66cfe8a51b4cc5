"""Read source tables, publish warehouse tables and materialize intermediate results."""
