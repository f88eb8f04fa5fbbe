"""Jobs that read input folders, apply operators and write output folders."""
