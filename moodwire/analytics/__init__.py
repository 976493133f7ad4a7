"""Reports over the landing tables and the scored history. They take and return DataFrames."""
