"""DataFrame-to-DataFrame operators that profile, join, rank and split ratings."""
