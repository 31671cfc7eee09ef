"""Structured Streaming jobs over late-arriving events: they keep counts,
the funnel, per-slot quality figures and the detail table current as landing
files arrive, and restart from their checkpoints without double counting."""
