"""Reusable DataFrame operators over message tables and delivery logs."""
