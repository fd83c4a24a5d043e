"""Multi-step plans: cleaning pipelines, specification registries and batch jobs."""
