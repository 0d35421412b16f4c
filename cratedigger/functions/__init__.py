"""Column-level functions: track uids, audio-feature rules and date windows."""
