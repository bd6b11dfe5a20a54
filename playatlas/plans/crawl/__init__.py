"""Jobs that plan the crawls and process their responses."""
