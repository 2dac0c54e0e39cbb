"""Tables updated incrementally by Structured Streaming as rows and files arrive."""
