"""DataFrame-to-DataFrame operators, grouped by domain. They do not read or write user files."""
