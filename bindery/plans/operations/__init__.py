"""Platform monitoring based on the run log: health, availability, offsets and retention."""
