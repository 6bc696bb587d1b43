"""HR queries and jobs for workers, titles and bonuses."""
