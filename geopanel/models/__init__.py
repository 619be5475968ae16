"""Statistical models of complaints and the effect of filming on them."""
