"""Training tables and model inputs."""
