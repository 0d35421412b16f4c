"""Multi-stage jobs: catalog refresh, playlist collection, discovery runs, backtests."""
