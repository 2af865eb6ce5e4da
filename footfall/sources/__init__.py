"""Event sources: stored tables, text files and topics."""
