"""Jobs that load and explore a shop's purchase log."""
