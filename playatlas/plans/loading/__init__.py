"""Jobs that load landed files into the tag, app and review tables, and validate the results."""
