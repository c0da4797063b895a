"""Orchestration of the five-stage pipeline, which can start, stop or resume at any stage."""
