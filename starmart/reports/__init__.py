"""Business and operations reports over the star schema."""
