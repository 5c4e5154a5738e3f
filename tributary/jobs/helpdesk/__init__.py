"""Helpdesk tickets and their comments."""
