"""DataFrame transformations. Cases and weather years are handled as columns rather than looped over."""
