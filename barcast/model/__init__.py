"""Random-forest regression for every series."""
