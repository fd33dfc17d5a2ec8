"""Jobs that run plans in sequence and write tables and reports to an output directory."""
