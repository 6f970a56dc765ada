"""Jobs and query-time views of the fire marts."""
