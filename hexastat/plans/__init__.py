"""Model definitions and build orchestration for each target."""
