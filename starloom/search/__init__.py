"""Maximum inner product search over the catalog without scoring every pair."""
