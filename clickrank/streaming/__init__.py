"""Structured Streaming versions of reading requests, building training rows,
training the model and ranking, each giving the same result as its batch form."""
