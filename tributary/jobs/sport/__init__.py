"""Football data: XML feeds of rosters, events and positions, and derived statistics."""
