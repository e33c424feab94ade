"""Jobs: each reads the clinic tables under a root folder and returns a DataFrame."""
