"""Graph analytics: linked accounts, review rings, density clusters and guest-listing networks."""
