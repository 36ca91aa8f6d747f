"""Market reports over the warehouse: prices, resales, ownership and the housing stock."""
