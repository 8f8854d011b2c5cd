"""Structured Streaming jobs that incrementally update stored tables as movement files arrive.

Documents can be loaded years after their entry date and late rows must not be dropped, so no job sets a
watermark. Unbounded state is therefore kept in the stored tables rather than in executor memory.
"""
