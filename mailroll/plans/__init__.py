"""The report and everything built on it, as DataFrame plans over typed inputs."""
