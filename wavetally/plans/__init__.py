"""Multi-step jobs that build, update and export stored tables."""
