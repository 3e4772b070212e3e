"""DataFrame -> DataFrame transformations; each one is lazy and returns a new plan."""
