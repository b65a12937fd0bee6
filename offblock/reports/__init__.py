"""Reports on the data and the models. Each report reads a data directory and returns a DataFrame."""
