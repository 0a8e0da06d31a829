"""Jobs that analyze the company ownership graph."""
