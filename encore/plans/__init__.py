"""Jobs of the library: each reads a source folder and returns a DataFrame."""
