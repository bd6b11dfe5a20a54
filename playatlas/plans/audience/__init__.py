"""Jobs that analyze audience overlap between apps."""
