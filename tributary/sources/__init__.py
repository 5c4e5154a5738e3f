"""Readers that load raw payloads, and decoders that parse them into rows."""
