"""Update tables incrementally as files arrive, using Structured Streaming and the same models as the batch build."""
