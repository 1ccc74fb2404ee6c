"""Jobs that predict which customers will spend over a threshold next month."""
