"""Transform raw extracts into a validated star schema."""
