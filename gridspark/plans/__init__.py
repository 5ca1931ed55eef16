"""Jobs over the landed tables and the publishing of their results."""
