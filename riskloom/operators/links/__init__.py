"""Point-in-time links between entities that share attribute values."""
