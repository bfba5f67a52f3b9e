"""End-to-end analyses.  Each ``run_*`` function takes a session and the
folder holding the input tables and returns the result DataFrame."""
