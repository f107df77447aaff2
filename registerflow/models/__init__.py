"""Statistical models of refusals, volumes and waiting times."""
