"""Jobs that create, clean and update stored tables."""
