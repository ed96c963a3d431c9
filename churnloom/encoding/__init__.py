"""Feature specs and encoders that are fitted on training data to vectorize model inputs."""
