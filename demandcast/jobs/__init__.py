"""Jobs that run operators against a warehouse and write to an output directory."""
