"""Jobs that compute the tables behind the standard charts. Rendering is left to an external plotting tool."""
