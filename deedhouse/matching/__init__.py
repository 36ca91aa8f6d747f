"""Entity resolution for names, addresses and parcels."""
