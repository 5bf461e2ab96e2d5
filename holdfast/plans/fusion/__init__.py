"""Score accounts with the saved models and combine the outputs into account profiles and portfolio reports."""
