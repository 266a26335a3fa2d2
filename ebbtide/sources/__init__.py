"""Sources of typed transactions: tables, streams, raw messages, console logs and synthetic data generators."""
