"""Models that impute missing catalog values and rank autocomplete suggestions."""
