"""Team chat: snapshots of teams, channels and members, and a change feed of messages."""
