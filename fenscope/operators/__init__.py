"""DataFrame-to-DataFrame transformations over visits. Each one processes all regions at once."""
