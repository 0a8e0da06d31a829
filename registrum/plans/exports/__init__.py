"""Jobs that load CSV deliveries and publish files."""
