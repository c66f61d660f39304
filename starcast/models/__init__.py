"""Rating prediction models: training, tuning, diagnostics, persistence and recommendations."""
