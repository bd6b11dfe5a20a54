"""Machine learning models. Training is distributed, and models collected to the driver don't grow with row count."""
