"""Writers. Every snapshot goes to a new path; nothing is modified in place."""
