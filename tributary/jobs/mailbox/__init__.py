"""Mailbox jobs for message records and the history log of additions and deletions."""
