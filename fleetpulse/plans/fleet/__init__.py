"""Fleet-wide counts and rates over the message archive."""
