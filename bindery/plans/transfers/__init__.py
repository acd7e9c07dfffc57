"""Replay and process money transfers between accounts using an event outbox."""
