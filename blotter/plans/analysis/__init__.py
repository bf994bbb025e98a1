"""Crime analysis by address, location and time."""
