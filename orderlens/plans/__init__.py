"""Jobs over a feed warehouse folder: each takes (spark, root) and returns a DataFrame."""
