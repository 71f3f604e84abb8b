"""Column-level helpers: date parsing, calendar terms and text formatting."""
