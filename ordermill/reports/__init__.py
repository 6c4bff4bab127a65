"""Marketing, finance and operations reports built on the marts."""
