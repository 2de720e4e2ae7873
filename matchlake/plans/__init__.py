"""Table-in, table-out models of the warehouse and the questions asked of it."""
