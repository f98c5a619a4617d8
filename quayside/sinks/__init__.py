"""Output sinks: folder-based tables, catalog tables, JSON Lines bundles and manifests."""
