"""Toxic span detection with a conditional random field."""
