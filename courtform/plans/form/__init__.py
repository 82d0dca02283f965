"""Pre-match and current player form."""
