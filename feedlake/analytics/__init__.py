"""Reports over the catalogue, the request log and the service log. Each takes DataFrames and returns a DataFrame."""
