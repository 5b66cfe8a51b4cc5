"""DataFrame transformations for the warehouse, independent of the order schema."""
