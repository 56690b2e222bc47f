"""Table operators: screening, cleaning, dimensions, bridges and the star-schema load."""
