"""Structured Streaming jobs that update warehouse tables as files arrive in a landing zone."""
