"""Load plans: building and merging the warehouse tables."""
