"""Multi-step pipelines that persist their results to a folder and are safe to rerun."""
