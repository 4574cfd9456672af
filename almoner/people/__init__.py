"""Person resolution: linking donors to the live registry by rules and by email."""
