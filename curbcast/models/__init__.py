"""Demand models. Each is fitted on the cluster as a `PipelineModel` that includes its feature encoding."""
