"""Models trained on historical activities and used to score later ones."""
