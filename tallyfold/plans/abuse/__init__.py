"""Jobs that detect abusive login sessions."""
