"""Rating models: fitting, tuning, evaluation and recommendations."""
